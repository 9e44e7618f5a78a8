SELECT product_id, quantity FROM stock
