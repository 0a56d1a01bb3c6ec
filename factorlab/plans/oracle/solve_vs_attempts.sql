WITH
-- include: sessions
-- include: cell_measures
x AS (SELECT cell, cell_order, rows, mean_attempts, 100.0 * solved_all / rows AS solve_pct FROM cm WHERE n > 0),
med AS (SELECT median(mean_attempts) AS median_attempts, median(solve_pct) AS median_solve_pct FROM x)
SELECT cell, cell_order, rows, mean_attempts, solve_pct, median_attempts, median_solve_pct,
       mean_attempts <= median_attempts AND solve_pct >= median_solve_pct AS better
FROM x, med
