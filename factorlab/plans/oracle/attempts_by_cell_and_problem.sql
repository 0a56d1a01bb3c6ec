WITH
-- include: sessions
-- include: catalog
-- include: named
nd AS (SELECT * FROM named WHERE attempts > 0 AND problem_name IS NOT NULL)
SELECT cell, cell_order, problem_name, count(*) AS n, avg(attempts) AS mean_attempts,
       coalesce(1.96 * stddev_samp(attempts) / sqrt(count(*)), 0.0) AS ci95,
       count(DISTINCT participant_id) AS participants, count_if(solved) AS solved
FROM nd GROUP BY cell, cell_order, problem_name
