WITH
-- include: sessions
-- include: treatment
latest AS (SELECT *, row_number() OVER (PARTITION BY participant_id, problem_id
                       ORDER BY logged_at DESC NULLS LAST, ingested_at DESC, attempts DESC, cell_order) AS nth
           FROM s_cells WHERE participant_id IS NOT NULL AND problem_id IS NOT NULL),
single AS (SELECT participant_id FROM s WHERE participant_id IS NOT NULL GROUP BY participant_id HAVING count(DISTINCT cell) = 1),
x AS (
  SELECT 'all' AS way, cell, cell_order, CAST(attempts AS DOUBLE) AS v FROM d
  UNION ALL SELECT 'no_repeats', cell, cell_order, attempts FROM (SELECT DISTINCT * FROM d)
  UNION ALL SELECT 'latest', cell, cell_order, attempts FROM latest WHERE nth = 1 AND attempts > 0
  UNION ALL SELECT 'one_treatment', cell, cell_order, attempts FROM d SEMI JOIN single USING (participant_id)
  UNION ALL SELECT 'participants', t.cell, t.cell_order, m.v
            FROM (SELECT participant_id, avg(attempts) AS v FROM d GROUP BY participant_id) m JOIN t USING (participant_id)
),
g AS (SELECT way, cell, cell_order, count(*) AS n, avg(v) AS mean_attempts, coalesce(1.96 * stddev_samp(v) / sqrt(count(*)), 0.0) AS ci95
      FROM x GROUP BY way, cell, cell_order)
SELECT way, cell, CAST(row_number() OVER (PARTITION BY way ORDER BY round(mean_attempts, 9), cell_order) AS INTEGER) AS position, n, mean_attempts, ci95,
       mean_attempts - max(CASE WHEN cell = '---' THEN mean_attempts END) OVER (PARTITION BY way) AS difference
FROM g
