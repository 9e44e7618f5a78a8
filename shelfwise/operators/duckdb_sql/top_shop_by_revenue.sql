SELECT shop_id, CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue
FROM purchases
GROUP BY shop_id
ORDER BY revenue DESC NULLS LAST, shop_id ASC NULLS LAST
LIMIT 1
