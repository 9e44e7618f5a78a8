WITH g AS (SELECT {area} AS area, payment_type, count(*) AS units FROM purchases GROUP BY 1, 2)
SELECT area, payment_type, units,
       CAST((units * 20000 + sum(units) OVER (PARTITION BY area)) // (2 * sum(units) OVER (PARTITION BY area)) AS DOUBLE) / 100 AS area_pct
FROM g
