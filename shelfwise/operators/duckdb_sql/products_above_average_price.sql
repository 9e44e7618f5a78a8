WITH priced AS (SELECT product_id, item_type, {price6} AS price FROM purchases),
stats AS (
  SELECT CAST(sum(price) * 1000000 AS HUGEINT) AS total_u, count(price) AS n FROM priced
)
SELECT DISTINCT p.product_id, p.item_type, CAST(p.price AS DOUBLE) AS price,
       CAST(CASE WHEN s.total_u >= 0
                 THEN (s.total_u * 2 + s.n * 10000) // (2 * s.n * 10000)
                 ELSE -((-s.total_u * 2 + s.n * 10000) // (2 * s.n * 10000)) END AS DOUBLE) / 100
         AS average_price
FROM priced p, stats s
WHERE s.n > 0 AND CAST(p.price * 1000000 AS HUGEINT) * s.n > s.total_u
