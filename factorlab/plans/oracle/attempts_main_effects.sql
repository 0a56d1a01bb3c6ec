WITH
-- include: sessions
long AS (
  SELECT 'O' AS factor, hide_tests AS level, attempts FROM d
  UNION ALL SELECT 'C', show_tries, attempts FROM d
  UNION ALL SELECT 'E', try_timer, attempts FROM d
),
agg AS (
  SELECT factor, level, count(*) AS n, avg(attempts) AS m,
         coalesce(1.96 * stddev_samp(attempts) / sqrt(count(*)), 0.0) AS ci
  FROM long GROUP BY factor, level
),
dom AS (
  SELECT * FROM (VALUES ('O', 1), ('C', 2), ('E', 3)) f(factor, factor_order),
                (VALUES (false), (true)) l(level)
)
SELECT dom.factor, CAST(dom.factor_order AS INTEGER) AS factor_order, dom.level,
       coalesce(agg.n, 0) AS n, coalesce(agg.m, 0.0) AS mean_attempts, coalesce(agg.ci, 0.0) AS ci95
FROM dom LEFT JOIN agg USING (factor, level)
