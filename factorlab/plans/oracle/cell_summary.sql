WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: cell_measures
-- include: sus_cells
-- include: bands
j AS (
  SELECT coalesce(cm.cell, sc.cell) AS cell, coalesce(cm.cell_order, sc.cell_order) AS cell_order,
         coalesce(cm.participants_all, 0) AS participants, coalesce(cm.n, 0) AS n,
         CASE WHEN cm.n > 0 THEN cm.mean_attempts END AS mean_attempts,
         CASE WHEN cm.n > 0 THEN cm.ci95 END AS ci95,
         CASE WHEN cm.n > 0 THEN 100.0 * cm.solved_attempted / cm.n END AS solve_pct_attempted,
         CASE WHEN cm.n > 0 THEN 100.0 * cm.solved_all / cm.rows END AS solve_pct_all,
         CASE WHEN cm.n > 0 AND cm.solved_attempted > 0 THEN cm.attempts_n / cm.solved_attempted END AS attempts_per_solve,
         coalesce(sc.n, 0) AS sus_n, sc.mean_sus, sc.ci95 AS sus_ci95
  FROM cm FULL JOIN sc ON cm.cell = sc.cell
)
SELECT j.cell, j.cell_order, j.participants, j.n, j.mean_attempts, j.ci95, j.solve_pct_attempted, j.solve_pct_all,
       j.attempts_per_solve, j.sus_n, j.mean_sus, j.sus_ci95, b.band, j.mean_sus / j.mean_attempts AS sus_per_attempt
FROM j LEFT JOIN bands b ON j.mean_sus >= b.lo AND (j.mean_sus < b.hi OR (b.band_order = 6 AND j.mean_sus <= b.hi))
