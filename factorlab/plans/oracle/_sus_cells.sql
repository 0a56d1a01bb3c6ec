-- Per-cell score statistics over U.
sc AS (
  SELECT cell, cell_order, count(*) AS n, avg(sus) AS mean_sus,
         coalesce(1.96 * stddev_samp(sus) / sqrt(count(*)), 0.0) AS ci95
  FROM u GROUP BY cell, cell_order
),
