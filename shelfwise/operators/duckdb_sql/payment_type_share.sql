SELECT payment_type, count(*) AS units,
       CAST((count(*) * 20000 + t.total) // (2 * t.total) AS DOUBLE) / 100 AS unit_pct,
       CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue
FROM purchases, (SELECT count(*) AS total FROM purchases) t
GROUP BY payment_type, t.total
