SELECT product_id, count(*) AS total_purchases
FROM purchases
GROUP BY product_id
ORDER BY total_purchases DESC, product_id ASC NULLS LAST
LIMIT 10
