WITH t AS (
  SELECT product_id, {day} AS day FROM purchases WHERE purchased_at IS NOT NULL AND product_id IS NOT NULL
),
u AS (
  SELECT product_id, count(*) FILTER (WHERE day > (SELECT max(day) FROM t) - 28) AS n FROM t GROUP BY product_id
),
h AS (SELECT product_id, sum(CAST(quantity AS BIGINT)) AS quantity_held FROM stock GROUP BY product_id),
j AS (
  SELECT coalesce(u.product_id, h.product_id) AS product_id, coalesce(u.n, 0) AS n, h.quantity_held
  FROM u FULL OUTER JOIN h ON u.product_id = h.product_id
)
SELECT product_id, n AS units_last_28d,
       CAST((n * 20000 + 28) // 56 AS DOUBLE) / 10000 AS daily_rate,
       CAST((n * 7 * 200 + 28) // 56 AS DOUBLE) / 100 AS forecast_next_7d,
       quantity_held,
       coalesce(quantity_held, 0) < CAST((n * 7 * 200 + 28) // 56 AS DOUBLE) / 100 AS restock_needed
FROM j
