WITH purchases AS (
  SELECT product_id, item_type, price, shop_id, payment_type, location, purchased_at, file_date
  FROM {rows:ingest_purchase_files}
),
stock AS (SELECT product_id, quantity FROM {rows:merge_stock_files})
SELECT * FROM {rows:retail_report}
