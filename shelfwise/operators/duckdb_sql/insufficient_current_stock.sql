WITH c AS (
  SELECT pid AS product_id, arg_max(qty, (file_date, file_name, line_no)) AS quantity, max(file_date) AS as_of
  FROM {stock_lines} WHERE valid GROUP BY pid
),
b AS (SELECT product_id, count(*) AS units_bought FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT c.product_id, c.quantity, c.as_of, b.units_bought
FROM c JOIN b ON c.product_id = b.product_id WHERE c.quantity < b.units_bought
