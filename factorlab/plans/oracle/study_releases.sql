-- Every release is computed anew from the rows that had arrived by its end.
WITH
-- include: sessions
releases AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS release FROM s),
g AS (SELECT release, cell, cell_order, count(*) AS n, avg(attempts) AS mean_attempts,
             coalesce(1.96 * stddev_samp(attempts) / sqrt(count(*)), 0.0) AS ci95, count(DISTINCT participant_id) AS participants,
             100.0 * count_if(solved) / count(*) AS solve_pct,
             CASE WHEN count_if(solved) > 0 THEN sum(attempts) / count_if(solved) END AS attempts_per_solve
      FROM releases JOIN d ON d.ingested_at < release + INTERVAL 1 MONTH
      GROUP BY release, cell, cell_order)
SELECT release, cell, CAST(row_number() OVER (PARTITION BY release ORDER BY round(mean_attempts, 9), cell_order) AS INTEGER) AS position,
       n, mean_attempts, ci95, participants, solve_pct, attempts_per_solve,
       mean_attempts - lag(mean_attempts) OVER (PARTITION BY cell ORDER BY release) AS change
FROM g
