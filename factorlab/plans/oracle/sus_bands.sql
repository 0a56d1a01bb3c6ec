WITH
-- include: sessions
-- include: treatment
-- include: survey
-- include: bands
done AS (SELECT 1)
SELECT u.participant_id, u.cell, u.sus, b.band, CAST(b.band_order AS INTEGER) AS band_order
FROM u LEFT JOIN bands b ON u.sus >= b.lo AND (u.sus < b.hi OR (b.band_order = 6 AND u.sus <= b.hi))
