WITH
-- include: sessions
-- include: treatment
-- include: survey
bv AS (SELECT cell AS grp, sus AS v FROM u),
bq AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
              stddev_samp(v) AS sd, min(v) AS min_v, max(v) AS max_v FROM bv GROUP BY grp),
bw AS (SELECT grp, n, min_v, max_v,
              1.059 * (CASE WHEN q3 > q1 THEN least(sd, (q3 - q1) / 1.349) ELSE sd END) * pow(n, -0.2) AS h
       FROM bq WHERE n >= 2 AND sd > 0),
grid AS (SELECT grp, CAST(i AS INTEGER) AS point, n, h,
                CASE WHEN i = 49 THEN max_v + 2 * h
                     ELSE (min_v - 2 * h) + i * ((max_v + 2 * h) - (min_v - 2 * h)) / 49.0 END AS x
         FROM bw, range(0, 50) r(i))
SELECT grid.grp AS cell, point, x,
       sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / sqrt(2 * pi()) / (n * h) AS density, h AS bandwidth
FROM grid JOIN bv ON bv.grp = grid.grp
GROUP BY grid.grp, point, x, n, h
