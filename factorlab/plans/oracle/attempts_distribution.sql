WITH
-- include: sessions
bv AS (SELECT cell AS grp, CAST(attempts AS DOUBLE) AS v FROM d),
-- include: box
co AS (SELECT DISTINCT cell, cell_order FROM d)
SELECT co.cell, co.cell_order, n, mean, q1, median, q3, lower_whisker, upper_whisker, outliers
FROM bx JOIN co ON co.cell = bx.grp
