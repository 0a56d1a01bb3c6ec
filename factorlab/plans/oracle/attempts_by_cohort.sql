WITH
-- include: sessions
x AS (SELECT e.cohort, d.cell, d.cell_order, d.participant_id, d.attempts
      FROM d LEFT JOIN enrollments e ON e.participant_id = d.participant_id),
g AS (SELECT cohort, cell, cell_order, count(DISTINCT participant_id) AS participants, count(*) AS n,
             avg(attempts) AS mean_attempts, coalesce(1.96 * stddev_samp(attempts) / sqrt(count(*)), 0.0) AS ci95
      FROM x GROUP BY cohort, cell, cell_order)
SELECT cohort, cell, cell_order,
       CAST(row_number() OVER (PARTITION BY cohort ORDER BY round(mean_attempts, 9), cell_order) AS INTEGER) AS position,
       participants, n, mean_attempts, ci95,
       max(CASE WHEN cell = '---' THEN mean_attempts END) OVER (PARTITION BY cohort) AS control_mean
FROM g
