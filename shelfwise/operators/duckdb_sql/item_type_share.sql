SELECT item_type,
       CAST((count(*) * 20000 + t.total) // (2 * t.total) AS DOUBLE) / 100 AS purchase_percentage
FROM purchases, (SELECT count(*) AS total FROM purchases) t
GROUP BY item_type, t.total
