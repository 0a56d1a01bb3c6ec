-- Adjective bands of the usability score, [lo, hi) with 100 in the top band.
bands AS (
  SELECT * FROM (VALUES (1, 0.0, 25.0, 'Peor imaginable'), (2, 25.0, 39.0, 'Pobre'), (3, 39.0, 52.0, 'OK'),
                        (4, 52.0, 73.0, 'Bueno'), (5, 73.0, 86.0, 'Excelente'),
                        (6, 86.0, 100.0, 'Mejor imaginable')) b(band_order, lo, hi, band)
),
