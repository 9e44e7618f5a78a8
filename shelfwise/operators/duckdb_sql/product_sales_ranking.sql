SELECT product_id, count(*) AS units, CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_id ASC NULLS LAST) AS INTEGER) AS unit_rank,
       CAST((count(*) * 20000 + t.total) // (2 * t.total) AS DOUBLE) / 100 AS share_pct
FROM purchases, (SELECT count(*) AS total FROM purchases) t
GROUP BY product_id, t.total
