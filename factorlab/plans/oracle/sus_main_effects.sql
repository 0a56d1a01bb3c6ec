WITH
-- include: sessions
-- include: treatment
-- include: survey
long AS (
  SELECT 'O' AS factor, hide_tests AS level, sus FROM u
  UNION ALL SELECT 'C', show_tries, sus FROM u
  UNION ALL SELECT 'E', try_timer, sus FROM u
),
agg AS (
  SELECT factor, level, count(*) AS n, avg(sus) AS m, coalesce(1.96 * stddev_samp(sus) / sqrt(count(*)), 0.0) AS ci
  FROM long GROUP BY factor, level
),
dom AS (
  SELECT * FROM (VALUES ('O', 1), ('C', 2), ('E', 3)) f(factor, factor_order), (VALUES (false), (true)) l(level)
)
SELECT dom.factor, CAST(dom.factor_order AS INTEGER) AS factor_order, dom.level, coalesce(agg.n, 0) AS n,
       coalesce(agg.m, 0.0) AS mean_sus, coalesce(agg.ci, 0.0) AS ci95, 68.0::DOUBLE AS benchmark
FROM dom LEFT JOIN agg USING (factor, level)
