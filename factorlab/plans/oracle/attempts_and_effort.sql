WITH
-- include: sessions
-- include: cell_measures
x AS (SELECT *, CASE WHEN solved_attempted > 0 THEN attempts_n / solved_attempted
                     ELSE CAST('Infinity' AS DOUBLE) END AS attempts_per_solve FROM ca)
SELECT cell, position, n, mean_attempts, ci95, control_mean, attempts_per_solve,
       max(CASE WHEN cell = '---' THEN attempts_per_solve END) OVER () AS control_per_solve
FROM x
