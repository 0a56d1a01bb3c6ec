WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: cell_measures
-- include: sus_cells
x AS (SELECT cm.cell, cm.cell_order, sc.mean_sus, cm.mean_attempts, sc.mean_sus / cm.mean_attempts AS r
      FROM cm JOIN sc USING (cell) WHERE cm.n > 0)
SELECT cell, CAST(row_number() OVER (ORDER BY round(r, 9), cell_order) AS INTEGER) AS position,
       mean_sus, mean_attempts, r AS sus_per_attempt
FROM x
