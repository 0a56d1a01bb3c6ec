WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: cell_measures
-- include: sus_cells
done AS (SELECT 1)
SELECT ca.cell, position, ca.n, mean_attempts, ca.ci95, control_mean, coalesce(sc.n, 0) AS sus_n,
       sc.mean_sus, coalesce(sc.ci95, 0.0) AS sus_ci95
FROM ca LEFT JOIN sc USING (cell)
