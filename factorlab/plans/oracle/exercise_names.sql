WITH
-- include: catalog
used AS (SELECT problem AS problem_id, count(*) AS session_rows FROM judge_sessions
         WHERE problem IS NOT NULL GROUP BY problem),
ids AS (SELECT problem_id FROM used UNION SELECT problem_id FROM catalog)
SELECT ids.problem_id,
       coalesce(c.problem_name, array_to_string(list_transform(
           regexp_extract_all(regexp_replace(translate(ids.problem_id, '-_', '  '), '^\s+|\s+$', '', 'g'),
                              '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
       ) AS problem_name,
       c.problem_id IS NOT NULL AS in_catalog, u.problem_id IS NOT NULL AS in_sessions, c.catalog_order,
       coalesce(u.session_rows, 0) AS session_rows
FROM ids LEFT JOIN catalog c USING (problem_id) LEFT JOIN used u USING (problem_id)
