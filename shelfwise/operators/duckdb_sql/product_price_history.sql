WITH c AS (
  SELECT product_id, {day} AS day, {price6} AS price, count(*) AS n
  FROM purchases
  WHERE purchased_at IS NOT NULL AND product_id IS NOT NULL AND {price6} IS NOT NULL
  GROUP BY 1, 2, 3
),
d AS (SELECT product_id, day, sum(n) AS units, arg_min(price, (-n, price)) AS modal FROM c GROUP BY 1, 2)
SELECT product_id, day, CAST(units AS BIGINT) AS units, CAST(modal AS DOUBLE) AS modal_price,
       CAST(lag(modal) OVER (PARTITION BY product_id ORDER BY day) AS DOUBLE) AS previous_modal_price,
       coalesce(modal <> lag(modal) OVER (PARTITION BY product_id ORDER BY day), false) AS price_changed
FROM d
