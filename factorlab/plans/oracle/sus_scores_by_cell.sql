WITH
-- include: sessions
-- include: treatment
-- include: survey
done AS (SELECT 1)
SELECT cell, sus, count(*) AS responses FROM u GROUP BY cell, sus
