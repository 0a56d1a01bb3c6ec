WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: points
both_panels AS (
  SELECT 'mean_attempts' AS metric, n_points, participants, slope, intercept, max_x FROM fa
  UNION ALL SELECT 'attempts_per_solve', n_points, participants, slope, intercept, max_x FROM fe
)
SELECT metric, n_points AS points, participants, slope, intercept, max(max_x) OVER () AS max_x_shared
FROM both_panels
