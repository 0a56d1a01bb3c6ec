WITH
-- include: sessions
-- include: catalog
-- include: named
bv AS (SELECT problem_name AS grp, CAST(attempts AS DOUBLE) AS v FROM named
       WHERE attempts > 0 AND problem_name IS NOT NULL),
-- include: box
names AS (SELECT problem_name, min(catalog_order) AS catalog_order FROM catalog GROUP BY problem_name),
j AS (
  SELECT coalesce(bx.grp, names.problem_name) AS problem_name, names.catalog_order, bx.*
  FROM bx FULL JOIN names ON bx.grp = names.problem_name
)
SELECT problem_name,
       CAST(row_number() OVER (ORDER BY catalog_order NULLS LAST, median NULLS LAST, problem_name) AS INTEGER)
         AS position,
       catalog_order IS NOT NULL AS in_catalog, coalesce(n, 0) AS n, mean, q1, median, q3,
       lower_whisker, upper_whisker, outliers, max(upper_whisker) OVER () AS whisker_ceiling
FROM j
