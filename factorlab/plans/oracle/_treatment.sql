-- Majority treatment per participant (ties give false).
t_votes AS (
  SELECT participant_id, count(*) AS sessions,
         2 * count_if(hide_tests) > count(*) AS hide_tests,
         2 * count_if(show_tries) > count(*) AS show_tries,
         2 * count_if(try_timer) > count(*) AS try_timer,
         (CASE WHEN 2 * count_if(hide_tests) = count(*) THEN 'O' ELSE '' END)
           || (CASE WHEN 2 * count_if(show_tries) = count(*) THEN 'C' ELSE '' END)
           || (CASE WHEN 2 * count_if(try_timer) = count(*) THEN 'E' ELSE '' END) AS tied
  FROM s WHERE participant_id IS NOT NULL GROUP BY participant_id
),
t AS (
  SELECT *, CAST(list_position(['---', 'O--', '-C-', '--E', 'OC-', 'O-E', '-CE', 'OCE'], cell) - 1 AS INTEGER) AS cell_order
  FROM (SELECT *, (CASE WHEN hide_tests THEN 'O' ELSE '-' END) || (CASE WHEN show_tries THEN 'C' ELSE '-' END)
                    || (CASE WHEN try_timer THEN 'E' ELSE '-' END) AS cell FROM t_votes)
),
