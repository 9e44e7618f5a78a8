SELECT product_id, CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue, count(*) AS units
FROM purchases
GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST
LIMIT 10
