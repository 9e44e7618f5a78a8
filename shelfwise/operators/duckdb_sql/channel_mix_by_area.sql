WITH g AS (
  SELECT {area} AS area,
         CASE WHEN shop_id IN (1, 2, 3) THEN 'online' WHEN shop_id IS NOT NULL THEN 'store' END AS channel,
         count(*) AS units, sum({price6}) AS rev
  FROM purchases GROUP BY 1, 2
)
SELECT area, channel, units, CAST(round(rev, 2) AS DOUBLE) AS revenue,
       CAST((units * 20000 + sum(units) OVER (PARTITION BY area)) // (2 * sum(units) OVER (PARTITION BY area)) AS DOUBLE) / 100 AS area_unit_pct
FROM g
