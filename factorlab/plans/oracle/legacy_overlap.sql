WITH
-- include: sessions
l_typed AS (
  SELECT carnet AS participant_id, problem_id,
         coalesce(lower(regexp_replace(hide_tests, '\s', '', 'g')) IN ('true', '1', 't', 'yes'), false) AS o,
         coalesce(lower(regexp_replace(show_tries, '\s', '', 'g')) IN ('true', '1', 't', 'yes'), false) AS c,
         coalesce(lower(regexp_replace(try_timer, '\s', '', 'g')) IN ('true', '1', 't', 'yes'), false) AS e
  FROM legacy_sessions
),
both_sources AS (
  SELECT 'judge' AS source, participant_id, problem_id, cell FROM s_cells
  UNION ALL
  SELECT 'legacy', participant_id, problem_id,
         (CASE WHEN o THEN 'O' ELSE '-' END) || (CASE WHEN c THEN 'C' ELSE '-' END) || (CASE WHEN e THEN 'E' ELSE '-' END)
  FROM l_typed
),
g AS (
  SELECT participant_id, problem_id, count_if(source = 'judge') AS judge_rows, count_if(source = 'legacy') AS legacy_rows,
         list_sort(list_distinct(list(cell) FILTER (WHERE source = 'judge'))) AS judge_cells,
         list_sort(list_distinct(list(cell) FILTER (WHERE source = 'legacy'))) AS legacy_cells
  FROM both_sources WHERE participant_id IS NOT NULL AND problem_id IS NOT NULL
  GROUP BY participant_id, problem_id
)
SELECT participant_id, problem_id, judge_rows, legacy_rows, judge_cells, legacy_cells,
       len(judge_cells) = 1 AND judge_cells = legacy_cells AS cells_agree
FROM g WHERE judge_rows > 0 AND legacy_rows > 0
