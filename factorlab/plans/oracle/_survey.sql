-- U: complete responses of participants with sessions, scored, with their treatment.
r AS (
  SELECT "user" AS participant_id, grupo, entry_time, submit_time,
         CASE WHEN regexp_full_match(regexp_replace(q1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q1, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q1, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q1,
         CASE WHEN regexp_full_match(regexp_replace(q2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q2, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q2,
         CASE WHEN regexp_full_match(regexp_replace(q3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q3, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q3, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q3,
         CASE WHEN regexp_full_match(regexp_replace(q4, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q4, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q4, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q4,
         CASE WHEN regexp_full_match(regexp_replace(q5, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q5, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q5, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q5,
         CASE WHEN regexp_full_match(regexp_replace(q6, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q6, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q6, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q6,
         CASE WHEN regexp_full_match(regexp_replace(q7, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q7, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q7, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q7,
         CASE WHEN regexp_full_match(regexp_replace(q8, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q8, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q8, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q8,
         CASE WHEN regexp_full_match(regexp_replace(q9, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q9, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q9, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q9,
         CASE WHEN regexp_full_match(regexp_replace(q10, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(q10, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(q10, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q10
  FROM sus_responses
),
u AS (
  SELECT r.*, CAST(2.5 * ((q1 - 1) + (5 - q2) + (q3 - 1) + (5 - q4) + (q5 - 1) + (5 - q6) + (q7 - 1) + (5 - q8) + (q9 - 1) + (5 - q10)) AS DOUBLE) AS sus,
         t.hide_tests, t.show_tries, t.try_timer, t.cell, t.cell_order
  FROM r JOIN t USING (participant_id)
  WHERE q1 IS NOT NULL AND q2 IS NOT NULL AND q3 IS NOT NULL AND q4 IS NOT NULL AND q5 IS NOT NULL AND q6 IS NOT NULL AND q7 IS NOT NULL AND q8 IS NOT NULL AND q9 IS NOT NULL AND q10 IS NOT NULL
),
