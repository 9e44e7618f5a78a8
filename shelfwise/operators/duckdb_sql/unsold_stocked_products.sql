SELECT product_id, count(*) AS stock_rows, sum(CAST(quantity AS BIGINT)) AS quantity_held
FROM stock
WHERE product_id NOT IN (SELECT product_id FROM purchases WHERE product_id IS NOT NULL)
GROUP BY product_id
