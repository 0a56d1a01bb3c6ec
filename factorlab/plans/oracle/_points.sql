-- Survey trend points: per-response x from the participant's attempted rows.
pm AS (
  SELECT participant_id, avg(attempts) AS mean_attempts, count_if(solved) AS solved_n,
         CAST(sum(attempts) AS BIGINT) AS attempts_n
  FROM d WHERE participant_id IS NOT NULL GROUP BY participant_id
),
pa AS (SELECT u.participant_id, u.cell, pm.mean_attempts AS x, u.sus FROM u JOIN pm USING (participant_id)),
pe AS (SELECT u.participant_id, u.cell, pm.attempts_n / pm.solved_n AS x, u.sus
       FROM u JOIN pm USING (participant_id) WHERE pm.solved_n > 0),
fa AS (SELECT CASE WHEN regr_count(sus, x) > 2 AND var_pop(x) > 0 THEN regr_slope(sus, x) END AS slope,
              CASE WHEN regr_count(sus, x) > 2 AND var_pop(x) > 0 THEN regr_intercept(sus, x) END AS intercept,
              CAST(regr_count(sus, x) AS BIGINT) AS n_points, min(x) AS min_x, max(x) AS max_x,
              count(DISTINCT participant_id) AS participants FROM pa),
fe AS (SELECT CASE WHEN regr_count(sus, x) > 2 AND var_pop(x) > 0 THEN regr_slope(sus, x) END AS slope,
              CASE WHEN regr_count(sus, x) > 2 AND var_pop(x) > 0 THEN regr_intercept(sus, x) END AS intercept,
              CAST(regr_count(sus, x) AS BIGINT) AS n_points, min(x) AS min_x, max(x) AS max_x,
              count(DISTINCT participant_id) AS participants FROM pe),
grid AS (SELECT CAST(i AS INTEGER) AS point FROM range(0, 50) r(i)),
