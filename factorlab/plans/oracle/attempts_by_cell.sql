WITH
-- include: sessions
-- include: cell_measures
done AS (SELECT 1)
SELECT cell, position, n, mean_attempts, ci95, control_mean, participants_attempted AS participants FROM ca
