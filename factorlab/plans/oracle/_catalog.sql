-- The catalog from raw config files: valid UTF-8 JSON objects with a non-blank id;
-- the first file in component-wise path order wins.
cfg_text AS (
  SELECT file_path, string_split(file_path, '/') AS parts, try(decode(body)) AS txt FROM exercise_configs
  WHERE string_split(file_path, '/')[-1] = 'config.json'
),
cfg_obj AS (
  SELECT parts, txt FROM cfg_text
  WHERE txt IS NOT NULL AND json_valid(txt) AND (CASE WHEN json_valid(txt) THEN json_type(txt::JSON) END) = 'OBJECT'
),
cfg AS (
  SELECT parts,
         regexp_replace(json_extract_string(txt::JSON, '$.id'), '^\s+|\s+$', '', 'g') AS problem_id,
         regexp_replace(json_extract_string(txt::JSON, '$.title'), '^\s+|\s+$', '', 'g') AS title,
         CASE WHEN len(parts) > 1 THEN array_to_string(parts[1:len(parts) - 1], '/') ELSE '.' END AS exercise_path
  FROM cfg_obj
),
cfg_first AS (
  SELECT problem_id, arg_min(title, parts) AS title, arg_min(exercise_path, parts) AS exercise_path,
         min(parts) AS parts
  FROM cfg WHERE problem_id IS NOT NULL AND problem_id <> '' GROUP BY problem_id
),
catalog AS (
  SELECT problem_id,
         CASE WHEN title IS NOT NULL AND title <> '' THEN title
              ELSE array_to_string(list_transform(
                     regexp_extract_all(regexp_replace(translate(problem_id, '-_', '  '), '^\s+|\s+$', '', 'g'),
                                        '(\p{L}+|\P{L}+)'),
                     lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
         END AS problem_name,
         exercise_path,
         CAST(row_number() OVER (ORDER BY parts) AS INTEGER) AS catalog_order
  FROM cfg_first
),
