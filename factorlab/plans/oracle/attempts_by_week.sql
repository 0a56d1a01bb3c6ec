WITH
-- include: sessions
x AS (SELECT CAST(date_trunc('week', logged_at) AS DATE) AS week, cell, cell_order, participant_id, attempts FROM d),
g AS (SELECT week, cell, cell_order, count(DISTINCT participant_id) AS participants, count(*) AS n,
             avg(attempts) AS mean_attempts, coalesce(1.96 * stddev_samp(attempts) / sqrt(count(*)), 0.0) AS ci95
      FROM x GROUP BY week, cell, cell_order)
SELECT week, cell, cell_order,
       CAST(row_number() OVER (PARTITION BY week ORDER BY round(mean_attempts, 9), cell_order) AS INTEGER) AS position,
       participants, n, mean_attempts, ci95,
       max(CASE WHEN cell = '---' THEN mean_attempts END) OVER (PARTITION BY week) AS control_mean
FROM g
