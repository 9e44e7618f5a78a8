WITH p AS (
  SELECT shop_id, {price6} AS price, date_trunc('month', coalesce({day}, file_date))::DATE AS own, file_date FROM purchases
),
b AS (
  SELECT *, file_date > own + INTERVAL 1 MONTH + INTERVAL 4 DAY AS late,
    date_trunc('month', file_date - INTERVAL 5 DAY)::DATE AS open_month
  FROM p
)
SELECT CASE WHEN late THEN open_month ELSE own END AS month, shop_id, count(*) AS units,
  CAST(round(sum(price), 2) AS DOUBLE) AS revenue, count(*) FILTER (late) AS late_units,
  CAST(round(sum(price) FILTER (late), 2) AS DOUBLE) AS late_revenue
FROM b GROUP BY ALL
