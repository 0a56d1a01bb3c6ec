WITH
-- include: sessions
-- include: cell_measures
done AS (SELECT 1)
SELECT cell, cell_order, participants_all AS participants, rows AS sessions FROM cm
