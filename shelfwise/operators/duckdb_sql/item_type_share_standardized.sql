SELECT nullif(lower(trim(nfc_normalize(item_type), E' \t\n\r\x0b\x0c')), '') AS item_type, count(*) AS units,
       CAST((count(*) * 20000 + t.total) // (2 * t.total) AS DOUBLE) / 100 AS purchase_percentage
FROM purchases, (SELECT count(*) AS total FROM purchases) t
GROUP BY 1, t.total
