WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: sus_cells
done AS (SELECT 1)
SELECT cell, cell_order, n, mean_sus, ci95, 68.0::DOUBLE AS benchmark, mean_sus > 68 AS above_benchmark FROM sc
