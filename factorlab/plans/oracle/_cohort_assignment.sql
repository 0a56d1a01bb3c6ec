-- Cohort-by-cohort assignment with seed '0': arrivals ordered by cohort, then as in
-- the single run; arrival i takes position i mod k of its block's md5-ordered permutation.
cohort_arrivals AS (
  SELECT participant_id, cohort,
         CAST(row_number() OVER (ORDER BY cohort, arrival_at NULLS LAST, participant_id) - 1 AS BIGINT) AS arrival_index
  FROM enrollments
),
cohort_pool AS (SELECT DISTINCT topic, CAST(variant AS INTEGER) AS variant, problem_id FROM exercise_variants),
cohort_sizes AS (SELECT topic, count(*) AS k FROM cohort_pool GROUP BY topic),
cohort_ranked AS (
  SELECT a.participant_id, a.cohort, a.arrival_index, p.topic, p.variant, p.problem_id, z.k,
         row_number() OVER (PARTITION BY a.participant_id, p.topic
                            ORDER BY md5('0:' || p.topic || ':' || CAST(a.arrival_index // z.k AS VARCHAR) || ':'
                                         || CAST(p.variant AS VARCHAR)), p.variant) - 1 AS pos
  FROM cohort_arrivals a, cohort_pool p JOIN cohort_sizes z USING (topic)
),
cohort_assigned AS (
  SELECT participant_id, cohort, arrival_index, topic, variant, problem_id FROM cohort_ranked WHERE pos = arrival_index % k
),
