WITH
-- include: cohort_assignment
done AS (SELECT 1)
SELECT participant_id, CAST(cohort AS INTEGER) AS cohort, arrival_index, topic, variant, problem_id FROM cohort_assigned
