WITH earned AS (
  SELECT product_id, sum({price6}) AS revenue FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
),
ranked AS (
  SELECT product_id, sum(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS before,
         sum(revenue) OVER () AS total
  FROM earned WHERE revenue > 0
),
t AS (
  SELECT product_id, {day} AS day FROM purchases
  WHERE product_id IS NOT NULL AND purchased_at IS NOT NULL AND {day} <= file_date
),
span AS (SELECT max(day) AS last_day, (max(day) - min(day) + 1) // 7 AS n FROM t),
weekly AS (
  SELECT product_id, (last_day - day) // 7 AS week, count(*) AS c FROM t, span WHERE (last_day - day) // 7 < n GROUP BY ALL
),
filled AS (
  SELECT e.product_id, w.c FROM earned AS e JOIN weekly AS w USING (product_id)
  UNION ALL
  SELECT product_id, 0 FROM (SELECT product_id, count(*) AS k FROM weekly GROUP BY 1), span, range(0, 10000) AS r(i) WHERE i < n - k
),
steady AS (SELECT product_id, count(*) AS n, sum(c) AS s, sum(c * c) AS q FROM filled GROUP BY product_id)
SELECT e.product_id, CAST(round(e.revenue, 2) AS DOUBLE) AS revenue,
       CASE WHEN r.before * 100 < r.total * 80 THEN 'A' WHEN r.before * 100 < r.total * 95 THEN 'B' ELSE 'C' END AS value_class,
       CASE WHEN 4 * (n * q - s * s) <= s * s THEN 'X' WHEN n * q - s * s <= s * s THEN 'Y' ELSE 'Z' END AS demand_class
FROM earned AS e LEFT JOIN ranked AS r USING (product_id) LEFT JOIN steady USING (product_id)
