WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: points
done AS (SELECT 1)
SELECT pe.cell, pe.x, pe.sus, fe.slope, fe.intercept, fe.n_points, fe.max_x FROM pe, fe
