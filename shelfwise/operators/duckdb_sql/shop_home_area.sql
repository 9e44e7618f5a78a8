WITH g AS (SELECT shop_id, {area} AS area, count(*) AS u FROM purchases WHERE shop_id IS NOT NULL GROUP BY 1, 2)
SELECT shop_id, units, area AS home_area, u AS home_units, areas FROM (
  SELECT shop_id, area, u, sum(u) OVER (PARTITION BY shop_id) AS units,
         count(*) OVER (PARTITION BY shop_id) AS areas,
         row_number() OVER (PARTITION BY shop_id ORDER BY u DESC, area) AS rn
  FROM g
) WHERE rn = 1
