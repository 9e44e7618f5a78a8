SELECT product_id, count(*) AS units FROM purchases GROUP BY product_id
