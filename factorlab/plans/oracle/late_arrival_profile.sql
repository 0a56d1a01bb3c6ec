WITH
-- include: sessions
x AS (SELECT cell, cell_order,
             CAST(floor((epoch_us(ingested_at) - epoch_us(logged_at)) / 86400000000) AS INTEGER) AS days_late
      FROM s_cells),
c AS (SELECT cell, cell_order, days_late, count(*) AS rows FROM x GROUP BY ALL)
SELECT cell, cell_order, days_late, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY cell) AS share_pct FROM c
