WITH
-- include: sessions
-- include: treatment
-- include: survey
bv AS (SELECT cell AS grp, sus AS v FROM u),
-- include: box
co AS (SELECT DISTINCT cell, cell_order FROM u)
SELECT co.cell, co.cell_order, n, mean, q1, median, q3, lower_whisker, upper_whisker, outliers,
       min_v AS min_sus, max_v AS max_sus, sd
FROM bx JOIN co ON co.cell = bx.grp
