WITH p AS (
  SELECT shop_id, {day} AS day FROM purchases
  WHERE shop_id IS NOT NULL AND purchased_at IS NOT NULL AND NOT coalesce({day} > file_date, false)
),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series((SELECT min(day) FROM p)::TIMESTAMP, (SELECT max(day) FROM p)::TIMESTAMP, INTERVAL 1 DAY) g(d)
),
per_day AS (SELECT day, count(p.shop_id) AS units FROM days LEFT JOIN p USING (day) GROUP BY day),
per_shop AS (SELECT shop_id, count(*) AS units FROM p GROUP BY shop_id),
idle AS (
  SELECT s.shop_id, s.units AS shop_units, d.day, d.units,
    d.day - CAST(row_number() OVER (PARTITION BY s.shop_id ORDER BY d.day) AS INTEGER) AS run
  FROM per_shop s CROSS JOIN per_day d ANTI JOIN p ON p.shop_id = s.shop_id AND p.day = d.day
),
runs AS (
  SELECT shop_id, min(day) AS first_day, max(day) AS last_day, any_value(shop_units) * sum(units) AS usual
  FROM idle GROUP BY shop_id, run
),
n AS (SELECT count(*) AS total FROM p)
SELECT shop_id, first_day, last_day, ((usual * 20 + total) // (2 * total)) / 10.0 AS expected_units
FROM runs, n WHERE usual >= 5 * total
