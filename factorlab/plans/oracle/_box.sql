-- Box statistics of (grp, v) rows: type-7 quartiles, whiskers and outliers.
bq AS (
  SELECT grp, count(*) AS n, avg(v) AS mean,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
         min(v) AS min_v, max(v) AS max_v, stddev_samp(v) AS sd
  FROM bv GROUP BY grp
),
bx AS (
  SELECT bq.*,
         (SELECT min(v) FROM bv WHERE bv.grp = bq.grp AND v >= bq.q1 - 1.5 * (bq.q3 - bq.q1)) AS lower_whisker,
         (SELECT max(v) FROM bv WHERE bv.grp = bq.grp AND v <= bq.q3 + 1.5 * (bq.q3 - bq.q1)) AS upper_whisker,
         (SELECT count(*) FROM bv WHERE bv.grp = bq.grp
            AND (v < bq.q1 - 1.5 * (bq.q3 - bq.q1) OR v > bq.q3 + 1.5 * (bq.q3 - bq.q1))) AS outliers
  FROM bq
),
