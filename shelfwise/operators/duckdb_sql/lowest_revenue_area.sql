SELECT {area} AS area, CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue
FROM purchases
GROUP BY 1
ORDER BY revenue ASC NULLS LAST, area ASC
LIMIT 1
