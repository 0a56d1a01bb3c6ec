WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: bands
x AS (
  SELECT cell, CAST(row_number() OVER (ORDER BY round(avg(sus), 9), min(cell_order)) AS INTEGER) AS position,
         count(*) AS n, avg(sus) AS mean_sus
  FROM u GROUP BY cell
  UNION ALL
  SELECT '*', CAST(NULL AS INTEGER), count(*), avg(sus) FROM u
)
SELECT x.cell, x.position, x.n, x.mean_sus, b.band
FROM x LEFT JOIN bands b ON x.mean_sus >= b.lo AND (x.mean_sus < b.hi OR (b.band_order = 6 AND x.mean_sus <= b.hi))
