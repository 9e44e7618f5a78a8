SELECT product_id, item_type, price, shop_id, payment_type, location, purchased_at, file_date, count(*) AS copies
FROM purchases
GROUP BY ALL
HAVING count(*) > 1
