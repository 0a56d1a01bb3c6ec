WITH
-- include: catalog
done AS (SELECT 1)
SELECT problem_id, problem_name, exercise_path, catalog_order FROM catalog
