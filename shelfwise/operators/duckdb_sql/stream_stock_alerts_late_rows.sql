WITH d AS (
  SELECT product_id, {day} AS day, count(*) AS n FROM purchases
  WHERE product_id IS NOT NULL AND purchased_at IS NOT NULL GROUP BY ALL
),
c AS (SELECT product_id, day, sum(n) OVER (PARTITION BY product_id ORDER BY day) AS sold FROM d),
s AS (SELECT row_number() OVER () AS k, product_id, quantity FROM stock WHERE quantity IS NOT NULL)
SELECT s.product_id, s.quantity AS quantity_in_stock, min(c.day) AS alert_date,
       CAST(min(c.sold) AS BIGINT) AS units_at_alert
FROM s JOIN c ON s.product_id = c.product_id AND c.sold > s.quantity
GROUP BY s.k, s.product_id, s.quantity
