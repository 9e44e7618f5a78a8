WITH d AS (
  SELECT pid AS product_id, file_date, arg_max(qty, (file_name, line_no)) AS quantity
  FROM {stock_lines} WHERE valid GROUP BY pid, file_date
)
SELECT product_id, file_date, quantity,
       lag(quantity) OVER (PARTITION BY product_id ORDER BY file_date) AS previous_quantity,
       CAST(quantity AS BIGINT) - lag(quantity) OVER (PARTITION BY product_id ORDER BY file_date) AS quantity_change
FROM d
