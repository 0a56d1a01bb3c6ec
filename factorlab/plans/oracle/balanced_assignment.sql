WITH
-- include: assignment
done AS (SELECT 1)
SELECT participant_id, arrival_index, topic, variant, problem_id FROM assigned
