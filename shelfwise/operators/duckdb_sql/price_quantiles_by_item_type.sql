WITH priced AS (SELECT item_type, {price6} AS price FROM purchases WHERE {price6} IS NOT NULL),
r AS (
  SELECT item_type, price, row_number() OVER (PARTITION BY item_type ORDER BY price) AS pos,
         count(*) OVER (PARTITION BY item_type) AS n
  FROM priced
)
SELECT item_type, n AS priced_units, CAST(min(price) AS DOUBLE) AS min_price,
       CAST(min(price) FILTER (WHERE pos = (n + 1) // 2) AS DOUBLE) AS median_price,
       CAST(min(price) FILTER (WHERE pos = (9 * n + 9) // 10) AS DOUBLE) AS p90_price,
       CAST(max(price) AS DOUBLE) AS max_price
FROM r GROUP BY item_type, n
