-- Per-cell measures over S (n, mean, interval and sums over D).
cm AS (
  SELECT cell, cell_order, count(*) AS rows,
         count_if(attempts > 0) AS n,
         avg(CASE WHEN attempts > 0 THEN attempts END) AS mean_attempts,
         coalesce(1.96 * stddev_samp(CASE WHEN attempts > 0 THEN attempts END)
                  / sqrt(count_if(attempts > 0)), 0.0) AS ci95,
         CAST(sum(CASE WHEN attempts > 0 THEN attempts END) AS BIGINT) AS attempts_n,
         count_if(attempts > 0 AND solved) AS solved_attempted,
         count_if(solved) AS solved_all,
         count(DISTINCT CASE WHEN attempts > 0 THEN participant_id END) AS participants_attempted,
         count(DISTINCT participant_id) AS participants_all
  FROM s_cells GROUP BY cell, cell_order
),
ca AS (
  SELECT *, CAST(row_number() OVER (ORDER BY round(mean_attempts, 9), cell_order) AS INTEGER) AS position,
         max(CASE WHEN cell = '---' THEN mean_attempts END) OVER () AS control_mean
  FROM cm WHERE n > 0
),
