WITH
-- include: sessions
-- include: treatment
done AS (SELECT 1)
SELECT participant_id, sessions, hide_tests, show_tries, try_timer, cell, cell_order, tied FROM t
