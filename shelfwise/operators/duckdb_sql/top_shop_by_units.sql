SELECT shop_id, count(*) AS total_sales
FROM purchases
GROUP BY shop_id
ORDER BY total_sales DESC, shop_id ASC NULLS LAST
LIMIT 1
