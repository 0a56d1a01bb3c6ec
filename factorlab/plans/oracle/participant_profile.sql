WITH
-- include: sessions
-- include: treatment
-- include: survey
pm AS (
  SELECT participant_id, count(*) AS attempted, avg(attempts) AS mean_attempts,
         CASE WHEN count_if(solved) > 0 THEN sum(attempts) / count_if(solved) END AS attempts_per_solve
  FROM d WHERE participant_id IS NOT NULL GROUP BY participant_id
),
ur AS (SELECT participant_id, count(*) AS responses, avg(sus) AS mean_sus FROM u GROUP BY participant_id)
SELECT t.participant_id, t.cell, coalesce(pm.attempted, 0) AS attempted, pm.mean_attempts, pm.attempts_per_solve,
       coalesce(ur.responses, 0) AS responses, ur.mean_sus
FROM t LEFT JOIN pm USING (participant_id) LEFT JOIN ur USING (participant_id)
