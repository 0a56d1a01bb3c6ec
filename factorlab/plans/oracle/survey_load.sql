WITH
-- include: sessions
-- include: treatment
-- include: survey
done AS (SELECT 1)
SELECT participant_id, grupo, entry_time, submit_time, q1, q2, q3, q4, q5, q6, q7, q8, q9, q10, sus,
       hide_tests, show_tries, try_timer, cell, cell_order
FROM u
