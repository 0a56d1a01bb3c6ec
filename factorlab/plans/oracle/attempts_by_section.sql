WITH
-- include: sessions
x AS (SELECT e.section, d.cell, d.cell_order, d.participant_id, d.attempts
      FROM d LEFT JOIN enrollments e ON e.participant_id = d.participant_id)
SELECT section, cell, cell_order, count(DISTINCT participant_id) AS participants, count(*) AS n,
       avg(attempts) AS mean_attempts, coalesce(1.96 * stddev_samp(attempts) / sqrt(count(*)), 0.0) AS ci95
FROM x GROUP BY section, cell, cell_order
