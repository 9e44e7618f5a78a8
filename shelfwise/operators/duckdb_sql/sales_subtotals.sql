WITH t AS (
  SELECT CAST(date_trunc('month', {day}) AS DATE) AS month, {area} AS area,
         nullif(lower(trim(nfc_normalize(item_type), E' \t\n\r\x0b\x0c')), '') AS item_type,
         nullif(lower(trim(nfc_normalize(payment_type), E' \t\n\r\x0b\x0c')), '') AS payment_type,
         {price6} AS price
  FROM purchases
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(area) = 0 THEN 'area' END,
                 CASE WHEN grouping(item_type) = 0 THEN 'item_type' END,
                 CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END) AS grouped_by,
       month, area, item_type, payment_type, count(*) AS units, CAST(round(sum(price), 2) AS DOUBLE) AS revenue
FROM t GROUP BY CUBE (month, area, item_type, payment_type)
