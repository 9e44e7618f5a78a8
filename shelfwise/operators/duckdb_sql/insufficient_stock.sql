WITH bought AS (
  SELECT product_id, count(*) AS purchases_made
  FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(s.product_id AS BIGINT) AS product_id, CAST(s.quantity AS INTEGER) AS quantity_in_stock,
       b.purchases_made
FROM stock s JOIN bought b ON s.product_id = b.product_id
WHERE s.quantity < b.purchases_made
