WITH
-- include: sessions
long AS (
  SELECT 'OxC' AS pair, hide_tests AS first_on, show_tries AS second_on, attempts FROM d
  UNION ALL SELECT 'OxE', hide_tests, try_timer, attempts FROM d
  UNION ALL SELECT 'CxE', show_tries, try_timer, attempts FROM d
),
agg AS (SELECT pair, first_on, second_on, count(*) AS n, avg(attempts) AS m FROM long GROUP BY ALL),
dom AS (
  SELECT * FROM (VALUES ('OxC'), ('OxE'), ('CxE')) p(pair), (VALUES (false), (true)) a(first_on),
                (VALUES (false), (true)) b(second_on)
)
SELECT dom.pair, dom.first_on, dom.second_on, coalesce(agg.n, 0) AS n, agg.m AS mean_attempts
FROM dom LEFT JOIN agg USING (pair, first_on, second_on)
