WITH
-- include: sessions
-- include: treatment
-- include: survey
numbered AS (SELECT *, row_number() OVER () AS response FROM u),
wide AS (SELECT cell, response, [q1 - 1, 5 - q2, q3 - 1, 5 - q4, q5 - 1, 5 - q6, q7 - 1, 5 - q8, q9 - 1, 5 - q10] AS p FROM numbered
         UNION ALL SELECT '*', response, [q1 - 1, 5 - q2, q3 - 1, 5 - q4, q5 - 1, 5 - q6, q7 - 1, 5 - q8, q9 - 1, 5 - q10] FROM numbered),
long AS (SELECT cell, i AS item_no, p[i] AS x, list_sum(p) AS total, list_sum(p) - p[i] AS rest FROM wide, range(1, 11) r(i)),
v AS (SELECT cell, item_no, count(*) AS n, var_samp(x) AS own, var_samp(total) AS total, var_samp(rest) AS rest, covar_samp(x, rest) AS shared
      FROM long GROUP BY cell, item_no)
SELECT cell, 'q' || item_no AS item, CAST(item_no AS INTEGER) AS item_no, n,
       10.0 / 9 * (1 - sum(own) OVER (PARTITION BY cell) / nullif(total, 0)) AS alpha,
       9.0 / 8 * (1 - (sum(own) OVER (PARTITION BY cell) - own) / nullif(rest, 0)) AS alpha_without,
       shared / nullif(sqrt(own) * sqrt(rest), 0) AS item_rest
FROM v
