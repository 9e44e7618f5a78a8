SELECT m.product_id, m.quantity AS reported_quantity, m.as_of,
       count(p.product_id) AS units_since, m.quantity - count(p.product_id) AS available
FROM {rows:merge_stock_files} AS m
LEFT JOIN (SELECT product_id, {day} AS day FROM purchases) AS p
  ON p.product_id = m.product_id AND p.day > m.as_of
GROUP BY m.product_id, m.quantity, m.as_of
