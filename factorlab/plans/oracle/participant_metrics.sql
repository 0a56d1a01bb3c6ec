WITH
-- include: sessions
pm AS (
  SELECT participant_id, count(*) AS attempted, avg(attempts) AS mean_attempts, count_if(solved) AS solved_n,
         CAST(sum(attempts) AS BIGINT) AS attempts_n
  FROM d WHERE participant_id IS NOT NULL GROUP BY participant_id
)
SELECT *, CASE WHEN solved_n > 0 THEN attempts_n / solved_n END AS attempts_per_solve FROM pm
