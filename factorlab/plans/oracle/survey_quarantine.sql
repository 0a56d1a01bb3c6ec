WITH
-- include: sessions
-- include: treatment
-- include: survey
bad AS (
  SELECT r.*, list_filter([CASE WHEN q1 IS NULL THEN 'q1' END, CASE WHEN q2 IS NULL THEN 'q2' END,
      CASE WHEN q3 IS NULL THEN 'q3' END, CASE WHEN q4 IS NULL THEN 'q4' END, CASE WHEN q5 IS NULL THEN 'q5' END,
      CASE WHEN q6 IS NULL THEN 'q6' END, CASE WHEN q7 IS NULL THEN 'q7' END, CASE WHEN q8 IS NULL THEN 'q8' END,
      CASE WHEN q9 IS NULL THEN 'q9' END, CASE WHEN q10 IS NULL THEN 'q10' END], lambda x: x IS NOT NULL) AS bad_items
  FROM r
)
SELECT participant_id, grupo, entry_time,
       CASE WHEN len(bad_items) > 0 THEN 'incomplete' ELSE 'no_sessions' END AS reason, bad_items
FROM bad
WHERE len(bad_items) > 0 OR participant_id NOT IN (SELECT participant_id FROM t)
