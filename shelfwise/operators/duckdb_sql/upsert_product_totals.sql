SELECT product_id, count(*) AS units, CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM purchases GROUP BY product_id
