WITH s AS (SELECT product_id, count(*) AS stock_rows, sum(CAST(quantity AS BIGINT)) AS quantity_held FROM stock GROUP BY product_id),
b AS (SELECT product_id, count(*) AS units_bought FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT coalesce(s.product_id, b.product_id) AS product_id, coalesce(s.stock_rows, 0) AS stock_rows,
       s.quantity_held, coalesce(b.units_bought, 0) AS units_bought,
       CASE WHEN s.quantity_held IS NULL THEN NULL
            ELSE greatest(coalesce(b.units_bought, 0) - s.quantity_held, 0) END AS shortfall
FROM s FULL OUTER JOIN b ON s.product_id = b.product_id
