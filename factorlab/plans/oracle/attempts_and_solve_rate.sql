WITH
-- include: sessions
-- include: cell_measures
x AS (SELECT *, 100.0 * solved_all / rows AS solve_pct FROM ca)
SELECT cell, position, n, mean_attempts, ci95, control_mean, solve_pct,
       max(CASE WHEN cell = '---' THEN solve_pct END) OVER () AS control_solve_pct
FROM x
