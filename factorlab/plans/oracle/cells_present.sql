WITH
-- include: sessions
x AS (SELECT DISTINCT cell, cell_order FROM s_cells)
SELECT cell, cell_order, CAST(length(replace(cell, '-', '')) AS INTEGER) AS active_factors,
       CAST(row_number() OVER (ORDER BY cell_order) AS INTEGER) AS position
FROM x
