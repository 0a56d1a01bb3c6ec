WITH
-- include: sessions
-- include: treatment
-- include: survey
a AS (SELECT count(DISTINCT participant_id) AS participants, count_if(attempts > 0) AS attempted_rows FROM s),
b AS (SELECT count(*) AS responses, avg(sus) AS mean_sus FROM u)
SELECT participants, attempted_rows, responses, mean_sus FROM a, b
