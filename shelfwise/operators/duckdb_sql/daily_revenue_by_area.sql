SELECT {day} AS day, {area} AS area, count(*) AS units, CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue
FROM purchases WHERE purchased_at IS NOT NULL GROUP BY 1, 2
