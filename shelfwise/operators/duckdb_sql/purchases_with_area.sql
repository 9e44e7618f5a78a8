SELECT product_id, item_type, price, shop_id, payment_type, location, purchased_at, file_date,
       {area} AS area
FROM purchases
