WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: points
done AS (SELECT 1)
SELECT pa.cell, pa.x, pa.sus, fa.slope, fa.intercept, fa.n_points, fa.max_x FROM pa, fa
