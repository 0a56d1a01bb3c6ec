WITH
-- include: sessions
-- include: treatment
-- include: survey
dp AS (SELECT DISTINCT participant_id FROM d WHERE participant_id IS NOT NULL),
long AS (
  SELECT 'sessions' AS population, cell, participant_id FROM s_cells
  UNION ALL SELECT 'attempted', cell, participant_id FROM d
  UNION ALL SELECT 'surveyed', cell, participant_id FROM u
  UNION ALL SELECT 'surveyed_with_attempts', cell, participant_id FROM u WHERE participant_id IN (SELECT participant_id FROM dp)
)
SELECT population, '*' AS cell, count(DISTINCT participant_id) AS participants, count(*) AS rows FROM long GROUP BY population
UNION ALL
SELECT population, cell, count(DISTINCT participant_id), count(*) FROM long GROUP BY population, cell
