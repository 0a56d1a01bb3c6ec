WITH
-- include: sessions
bv AS (SELECT cell AS grp, CAST(attempts AS DOUBLE) AS v FROM d),
-- include: box
vc AS (SELECT cell, attempts, count(*) AS rows FROM d GROUP BY cell, attempts)
SELECT vc.cell, vc.attempts,
       CASE WHEN vc.attempts < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side, vc.rows
FROM vc JOIN bx ON bx.grp = vc.cell
WHERE vc.attempts < q1 - 1.5 * (q3 - q1) OR vc.attempts > q3 + 1.5 * (q3 - q1)
