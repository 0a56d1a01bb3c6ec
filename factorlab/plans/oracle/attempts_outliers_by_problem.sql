WITH
-- include: sessions
-- include: catalog
-- include: named
bv AS (SELECT problem_name AS grp, CAST(attempts AS DOUBLE) AS v FROM named
       WHERE attempts > 0 AND problem_name IS NOT NULL),
-- include: box
vc AS (SELECT problem_name, attempts, count(*) AS rows FROM named
       WHERE attempts > 0 AND problem_name IS NOT NULL GROUP BY problem_name, attempts)
SELECT vc.problem_name, vc.attempts,
       CASE WHEN vc.attempts < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side, vc.rows
FROM vc JOIN bx ON bx.grp = vc.problem_name
WHERE vc.attempts < q1 - 1.5 * (q3 - q1) OR vc.attempts > q3 + 1.5 * (q3 - q1)
