WITH
-- include: sessions
-- include: treatment
ranked AS (SELECT *, row_number() OVER (PARTITION BY participant_id, problem_id ORDER BY logged_at, ingested_at, attempts, solved) AS nth
           FROM d WHERE participant_id IS NOT NULL AND problem_id IS NOT NULL AND logged_at IS NOT NULL),
c AS (SELECT participant_id, attempts, solved, attempts / avg(attempts) OVER (PARTITION BY problem_id) AS relative,
             row_number() OVER (PARTITION BY participant_id ORDER BY logged_at, problem_id) AS step
      FROM ranked WHERE nth = 1)
SELECT t.cell, CAST(step AS INTEGER) AS step, count(*) AS n, avg(attempts) AS mean_attempts, 100.0 * count_if(solved) / count(*) AS solve_pct,
       avg(relative) AS relative_attempts
FROM c JOIN t USING (participant_id) GROUP BY t.cell, step
