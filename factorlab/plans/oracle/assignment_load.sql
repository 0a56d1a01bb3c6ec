WITH
-- include: assignment
c AS (SELECT topic, variant, count(*) AS cnt FROM assigned GROUP BY topic, variant),
j AS (SELECT p.topic, p.variant, coalesce(c.cnt, 0) AS count FROM (SELECT DISTINCT topic, variant FROM pool) p
      LEFT JOIN c USING (topic, variant)),
tot AS (SELECT count(*) AS total_assignments, count(DISTINCT participant_id) AS total_participants FROM assigned)
SELECT topic, variant, count, min(count) OVER (PARTITION BY topic) AS min_count,
       max(count) OVER (PARTITION BY topic) AS max_count,
       count > min(count) OVER (PARTITION BY topic) AS above_min, total_assignments, total_participants
FROM j, tot
