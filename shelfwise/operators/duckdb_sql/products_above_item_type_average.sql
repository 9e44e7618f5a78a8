WITH priced AS (SELECT item_type, product_id, {price6} AS price FROM purchases),
m AS (
  SELECT item_type, CAST(sum(price) * 1000000 AS HUGEINT) AS u, count(price) AS n
  FROM priced GROUP BY item_type
)
SELECT DISTINCT p.item_type, p.product_id, CAST(p.price AS DOUBLE) AS price,
       CASE WHEN m.u >= 0 THEN CAST((m.u * 2 + m.n * 10000) // (2 * m.n * 10000) AS DOUBLE) / 100
            ELSE -CAST((-m.u * 2 + m.n * 10000) // (2 * m.n * 10000) AS DOUBLE) / 100 END AS type_average_price
FROM priced p JOIN m ON p.item_type IS NOT DISTINCT FROM m.item_type
WHERE m.n > 0 AND CAST(p.price * 1000000 AS HUGEINT) * m.n > m.u
