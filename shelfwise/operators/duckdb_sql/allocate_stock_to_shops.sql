WITH b AS (
  SELECT product_id, shop_id, count(*) AS units_sold FROM purchases
  WHERE product_id IS NOT NULL AND shop_id IS NOT NULL GROUP BY ALL
),
h AS (SELECT product_id, sum(quantity)::HUGEINT AS held FROM stock GROUP BY product_id HAVING sum(quantity) > 0),
t AS (SELECT product_id, sum(units_sold)::HUGEINT AS total FROM b GROUP BY product_id),
x AS (
  SELECT b.*, held, held * units_sold // total AS whole, held * units_sold % total AS rest
  FROM b JOIN h USING (product_id) JOIN t USING (product_id)
),
spare AS (SELECT product_id, any_value(held) - sum(whole) AS units FROM x GROUP BY product_id)
SELECT x.product_id, x.shop_id, x.units_sold,
  (x.whole + CASE WHEN (
    SELECT count(*) FROM x y WHERE y.product_id = x.product_id
      AND (y.rest > x.rest OR (y.rest = x.rest AND y.shop_id < x.shop_id))
  ) < spare.units THEN 1 ELSE 0 END)::BIGINT AS allocated_units
FROM x JOIN spare USING (product_id)
