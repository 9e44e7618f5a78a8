WITH priced AS (SELECT product_id, item_type, {price6} AS price FROM purchases),
stats AS (
  SELECT CAST(sum(price) * 1000000 AS HUGEINT) AS total_u, count(price) AS n FROM priced
)
SELECT count(*) AS row_count FROM (
  SELECT DISTINCT p.product_id, p.item_type, p.price
  FROM priced p, stats s
  WHERE s.n > 0 AND CAST(p.price * 1000000 AS HUGEINT) * s.n > s.total_u
)
