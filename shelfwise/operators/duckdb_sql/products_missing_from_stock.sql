SELECT product_id, count(*) AS units_bought
FROM purchases
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stock)
GROUP BY product_id
