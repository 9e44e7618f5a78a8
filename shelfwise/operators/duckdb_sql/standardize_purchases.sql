SELECT product_id,
       nullif(lower(trim(nfc_normalize(item_type), E' \t\n\r\x0b\x0c')), '') AS item_type,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       shop_id,
       nullif(lower(trim(nfc_normalize(payment_type), E' \t\n\r\x0b\x0c')), '') AS payment_type,
       location, purchased_at, file_date,
       coalesce(NOT isnan(location.lon) AND location.lon >= -180 AND location.lon <= 180, false) AS lon_valid,
       {area} AS area
FROM purchases
