WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: points
g AS (SELECT point, CASE WHEN point = 49 THEN max_x ELSE min_x + point * (max_x - min_x) / 49.0 END AS x,
             slope, intercept FROM grid, fa WHERE slope IS NOT NULL)
SELECT point, x, intercept + slope * x AS y FROM g
