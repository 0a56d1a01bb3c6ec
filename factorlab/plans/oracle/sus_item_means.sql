WITH
-- include: sessions
-- include: treatment
-- include: survey
long AS (
  SELECT cell, 'q1' AS item, 1 AS item_no, q1 AS v FROM u UNION ALL SELECT cell, 'q2', 2, q2 FROM u
  UNION ALL SELECT cell, 'q3', 3, q3 FROM u UNION ALL SELECT cell, 'q4', 4, q4 FROM u
  UNION ALL SELECT cell, 'q5', 5, q5 FROM u UNION ALL SELECT cell, 'q6', 6, q6 FROM u
  UNION ALL SELECT cell, 'q7', 7, q7 FROM u UNION ALL SELECT cell, 'q8', 8, q8 FROM u
  UNION ALL SELECT cell, 'q9', 9, q9 FROM u UNION ALL SELECT cell, 'q10', 10, q10 FROM u
)
SELECT cell, item, CAST(item_no AS INTEGER) AS item_no, count(*) AS n, avg(v) AS mean_answer
FROM long GROUP BY cell, item, item_no
