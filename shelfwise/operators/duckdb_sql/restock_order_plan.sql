WITH p AS (
  SELECT product_id, {day} AS day FROM purchases
  WHERE product_id IS NOT NULL AND purchased_at IS NOT NULL AND NOT coalesce({day} > file_date, false)
),
c AS ({rows:merge_stock_files}),
x AS (
  SELECT c.product_id, c.as_of,
    c.quantity - (SELECT count(*) FROM p WHERE p.product_id = c.product_id AND p.day > c.as_of) AS available_units,
    (SELECT count(*) FROM p WHERE p.product_id = c.product_id AND p.day > (SELECT max(day) FROM p) - 28) AS expected_units
  FROM c
)
SELECT *, expected_units - available_units AS order_units FROM x WHERE expected_units > available_units
