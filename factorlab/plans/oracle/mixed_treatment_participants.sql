WITH
-- include: sessions
-- include: treatment
pc AS (SELECT participant_id, list(cell ORDER BY cell_order) AS cells
       FROM (SELECT DISTINCT participant_id, cell, cell_order FROM s_cells WHERE participant_id IS NOT NULL)
       GROUP BY participant_id)
SELECT pc.participant_id, pc.cells, CAST(len(pc.cells) AS INTEGER) AS cell_count, t.sessions,
       t.cell AS majority_cell
FROM pc JOIN t USING (participant_id)
WHERE len(pc.cells) >= 2
