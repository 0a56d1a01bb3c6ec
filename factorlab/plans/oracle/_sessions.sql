-- S: the clean session rows (problem names are not needed by the cell analyses).
s_typed AS (
  SELECT "user" AS participant_id, problem AS problem_id,
         coalesce(lower(regexp_replace(hide_tests, '\s', '', 'g')) IN ('true', '1', 't', 'yes'), false) AS hide_tests,
         coalesce(lower(regexp_replace(show_tries, '\s', '', 'g')) IN ('true', '1', 't', 'yes'), false) AS show_tries,
         coalesce(lower(regexp_replace(try_timer, '\s', '', 'g')) IN ('true', '1', 't', 'yes'), false) AS try_timer,
         coalesce(lower(regexp_replace(solved, '\s', '', 'g')) IN ('true', '1', 't', 'yes'), false) AS solved,
         CASE WHEN regexp_full_match(regexp_replace(attempts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(attempts, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(attempts, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS a_num,
         logged_at, ingested_at
  FROM judge_sessions
),
s AS (
  SELECT participant_id, problem_id, hide_tests, show_tries, try_timer, solved,
         coalesce(TRY_CAST(trunc(a_num) AS BIGINT), 0) AS attempts,
         (CASE WHEN hide_tests THEN 'O' ELSE '-' END) || (CASE WHEN show_tries THEN 'C' ELSE '-' END)
           || (CASE WHEN try_timer THEN 'E' ELSE '-' END) AS cell,
         logged_at, ingested_at
  FROM s_typed
),
s_cells AS (
  SELECT *, CAST(list_position(['---', 'O--', '-C-', '--E', 'OC-', 'O-E', '-CE', 'OCE'], cell) - 1 AS INTEGER) AS cell_order FROM s
),
d AS (SELECT * FROM s_cells WHERE attempts > 0),
