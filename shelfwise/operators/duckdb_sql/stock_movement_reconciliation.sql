WITH l AS (
  SELECT product_id, file_date, quantity, lag(file_date) OVER w AS previous_date, previous_quantity
  FROM {rows:stock_level_history} WINDOW w AS (PARTITION BY product_id ORDER BY file_date)
)
SELECT l.product_id, file_date AS report_date, quantity, previous_date, previous_quantity,
       count(p.product_id) AS units_sold,
       CAST(quantity AS BIGINT) - previous_quantity + count(p.product_id) AS unexplained_change
FROM l LEFT JOIN (SELECT product_id, {day} AS day FROM purchases) AS p
  ON p.product_id = l.product_id AND p.day > l.previous_date AND p.day <= l.file_date
WHERE previous_date IS NOT NULL
GROUP BY l.product_id, file_date, quantity, previous_date, previous_quantity
