WITH t AS (SELECT product_id, {day} AS day FROM purchases WHERE purchased_at IS NOT NULL),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM t),
weeks AS (
  SELECT last_day - 6 - 7 * CAST(k AS INTEGER) AS week_start
  FROM span, range(0, 10000) AS r(k) WHERE last_day - 6 - 7 * CAST(k AS INTEGER) >= first_day + 28
),
held AS (
  SELECT week_start, product_id, count(*) FILTER (WHERE day >= week_start) AS actual,
         count(*) FILTER (WHERE day < week_start) AS before
  FROM weeks JOIN t ON day BETWEEN week_start - 28 AND week_start + 6
  WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, count(*) AS products, CAST(sum(actual) AS BIGINT) AS actual_units,
       CAST(sum(before) AS DOUBLE) / 4 AS forecast_units, CAST(sum(abs(4 * actual - before)) AS DOUBLE) / 4 AS absolute_error,
       CASE WHEN sum(actual) > 0 THEN
         CAST((sum(abs(4 * actual - before)) * 10000 + 2 * sum(actual)) // (4 * sum(actual)) AS DOUBLE) / 100 END AS error_pct
FROM held GROUP BY week_start
