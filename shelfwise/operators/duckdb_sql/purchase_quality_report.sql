WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id_null,
    count(*) FILTER (WHERE item_type IS NULL) AS item_type_null,
    count(*) FILTER (WHERE price IS NULL) AS price_null,
    count(*) FILTER (WHERE isnan(price)) AS price_nan,
    count(*) FILTER (WHERE price <= 0) AS price_not_positive,
    count(*) FILTER (WHERE shop_id IS NULL) AS shop_id_null,
    count(*) FILTER (WHERE payment_type IS NULL) AS payment_type_null,
    count(*) FILTER (WHERE payment_type NOT IN ('card', 'cash', 'paypal', 'wallet', 'transfer', 'gift_card')) AS payment_type_not_canonical,
    count(*) FILTER (WHERE location IS NULL) AS location_null,
    count(*) FILTER (WHERE location IS NOT NULL AND (location.lon IS NULL OR isnan(location.lon) OR location.lon < -180 OR location.lon > 180)) AS lon_invalid,
    count(*) FILTER (WHERE purchased_at IS NULL) AS purchased_at_null,
    count(*) FILTER (WHERE file_date - {day} > 1) AS late_arrival,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_row
  FROM purchases
)
SELECT check_name, bad_rows,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((bad_rows * 20000 + total) // (2 * total) AS DOUBLE) / 100 END AS bad_pct
FROM c UNPIVOT (bad_rows FOR check_name IN (
  product_id_null, item_type_null, price_null, price_nan, price_not_positive, shop_id_null,
  payment_type_null, payment_type_not_canonical, location_null, lon_invalid, purchased_at_null,
  late_arrival, repeated_row))
