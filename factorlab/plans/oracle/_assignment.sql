-- Balanced assignment with seed '0': arrival i takes position i mod k of its
-- block's permutation, the variants ordered by md5('seed:topic:block:variant').
arrivals AS (
  SELECT participant_id,
         CAST(row_number() OVER (ORDER BY arrival_at NULLS LAST, participant_id) - 1 AS BIGINT) AS arrival_index
  FROM enrollments
),
pool AS (SELECT DISTINCT topic, CAST(variant AS INTEGER) AS variant, problem_id FROM exercise_variants),
sizes AS (SELECT topic, count(*) AS k FROM pool GROUP BY topic),
ranked AS (
  SELECT a.participant_id, a.arrival_index, p.topic, p.variant, p.problem_id, z.k,
         row_number() OVER (PARTITION BY a.participant_id, p.topic
                            ORDER BY md5('0:' || p.topic || ':' || CAST(a.arrival_index // z.k AS VARCHAR) || ':'
                                         || CAST(p.variant AS VARCHAR)), p.variant) - 1 AS pos
  FROM arrivals a, pool p JOIN sizes z USING (topic)
),
assigned AS (
  SELECT participant_id, arrival_index, topic, variant, problem_id FROM ranked WHERE pos = arrival_index % k
),
