WITH
-- include: sessions
-- include: catalog
-- include: named
nn AS (SELECT * FROM named WHERE problem_name IS NOT NULL),
g AS (
  SELECT problem_name, count(*) AS rows, count_if(attempts > 0) AS attempted,
         count(DISTINCT CASE WHEN attempts > 0 THEN participant_id END) AS participants,
         count_if(attempts > 0 AND solved) AS solved_a,
         sum(CASE WHEN attempts > 0 THEN attempts END) AS attempts_a,
         quantile_cont(CASE WHEN attempts > 0 THEN attempts END, 0.5) AS median_attempts
  FROM nn GROUP BY problem_name
)
SELECT problem_name, problem_name IN (SELECT problem_name FROM catalog) AS in_catalog, rows, attempted, participants,
       CASE WHEN attempted > 0 THEN 100.0 * solved_a / attempted END AS solve_pct,
       CASE WHEN solved_a > 0 THEN attempts_a / solved_a END AS attempts_per_solve,
       CAST(median_attempts AS DOUBLE) AS median_attempts
FROM g
