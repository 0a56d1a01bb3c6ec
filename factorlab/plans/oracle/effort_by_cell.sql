WITH
-- include: sessions
-- include: cell_measures
x AS (SELECT *, CASE WHEN solved_attempted > 0 THEN attempts_n / solved_attempted END AS aps FROM cm WHERE n > 0)
SELECT cell, CAST(row_number() OVER (ORDER BY round(aps, 9) NULLS LAST, cell_order) AS INTEGER) AS position,
       solved_attempted AS solved_n, attempts_n, aps AS attempts_per_solve
FROM x
