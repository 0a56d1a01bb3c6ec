WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: cell_measures
-- include: sus_cells
x AS (SELECT cm.cell, cm.cell_order, sc.mean_sus,
             CASE WHEN solved_attempted > 0 THEN attempts_n / solved_attempted END AS aps,
             CASE WHEN solved_attempted > 0 THEN sc.mean_sus * solved_attempted / attempts_n ELSE 0.0 END AS r
      FROM cm JOIN sc USING (cell) WHERE cm.n > 0)
SELECT cell, CAST(row_number() OVER (ORDER BY round(r, 9), cell_order) AS INTEGER) AS position,
       mean_sus, aps AS attempts_per_solve, r AS sus_per_effort
FROM x
