WITH
-- include: sessions
-- include: cell_measures
x AS (SELECT *, 100.0 * solved_attempted / n AS solve_pct FROM cm WHERE n > 0)
SELECT cell, CAST(row_number() OVER (ORDER BY round(solve_pct, 9), cell_order) AS INTEGER) AS position,
       n, solved_attempted AS solved, solve_pct
FROM x
