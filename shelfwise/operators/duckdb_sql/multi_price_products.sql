WITH g AS (
  SELECT product_id, {price6} AS price, count(*) AS c FROM purchases
  WHERE product_id IS NOT NULL AND {price6} IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, count(*) AS price_count, CAST(min(price) AS DOUBLE) AS min_price,
       CAST(max(price) AS DOUBLE) AS max_price, CAST(arg_min(price, (-c, price)) AS DOUBLE) AS modal_price
FROM g GROUP BY product_id HAVING count(*) >= 2
