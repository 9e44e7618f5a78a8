WITH d AS (SELECT count(DISTINCT {day}) AS days FROM purchases WHERE purchased_at IS NOT NULL),
h AS (SELECT product_id, sum(CAST(quantity AS BIGINT)) AS quantity_held FROM stock WHERE quantity IS NOT NULL GROUP BY product_id),
u AS (SELECT product_id, count(*) AS units FROM purchases WHERE purchased_at IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id)
SELECT h.product_id, h.quantity_held, coalesce(u.units, 0) AS units,
       CASE WHEN d.days = 0 THEN NULL
            ELSE CAST((coalesce(u.units, 0) * 20000 + d.days) // (2 * d.days) AS DOUBLE) / 10000 END AS daily_units,
       CASE WHEN coalesce(u.units, 0) = 0 THEN NULL
            WHEN h.quantity_held >= 0 THEN CAST((h.quantity_held * d.days * 20 + u.units) // (2 * u.units) AS DOUBLE) / 10
            ELSE -CAST((-h.quantity_held * d.days * 20 + u.units) // (2 * u.units) AS DOUBLE) / 10 END AS days_of_cover
FROM h LEFT JOIN u ON h.product_id = u.product_id, d
