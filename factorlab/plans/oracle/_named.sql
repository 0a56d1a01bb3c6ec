-- S rows with exercise names: catalog title, else the humanised id (raw id when
-- the catalog is empty).
named AS (
  SELECT s_cells.*,
         CASE WHEN problem_id IS NULL THEN NULL
              WHEN (SELECT count(*) FROM catalog) = 0 THEN problem_id
              ELSE coalesce(c.problem_name, array_to_string(list_transform(
                     regexp_extract_all(regexp_replace(translate(problem_id, '-_', '  '), '^\s+|\s+$', '', 'g'),
                                        '(\p{L}+|\P{L}+)'),
                     lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''))
         END AS problem_name
  FROM s_cells LEFT JOIN catalog c USING (problem_id)
),
