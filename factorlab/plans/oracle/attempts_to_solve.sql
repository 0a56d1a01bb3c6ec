WITH
-- include: sessions
v AS (SELECT DISTINCT cell, cell_order, attempts FROM d),
risk AS (SELECT v.cell, v.cell_order, v.attempts, count(*) AS at_risk, count_if(d.attempts = v.attempts AND solved) AS solved,
                count_if(d.attempts = v.attempts AND NOT solved) AS given_up
         FROM v JOIN d ON d.cell = v.cell AND d.attempts >= v.attempts GROUP BY ALL),
curve AS (SELECT a.*, (SELECT 1 - product(1 - b.solved / b.at_risk) FROM risk b WHERE b.cell = a.cell AND b.attempts <= a.attempts) AS solved_share
          FROM risk a)
SELECT cell, cell_order, attempts, at_risk, solved, given_up, solved_share,
       min(CASE WHEN round(solved_share, 9) >= 0.5 THEN attempts END) OVER (PARTITION BY cell) AS median_attempts
FROM curve
