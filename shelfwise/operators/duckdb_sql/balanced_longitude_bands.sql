WITH v AS (
  SELECT location.lon AS lon, row_number() OVER (ORDER BY location.lon) AS pos, count(*) OVER () AS n
  FROM purchases
  WHERE location.lon IS NOT NULL AND NOT isnan(location.lon) AND location.lon BETWEEN -180 AND 180
),
cuts AS (
  SELECT max(lon) FILTER (WHERE pos = (1 * n + 4) // 5) AS c1, max(lon) FILTER (WHERE pos = (2 * n + 4) // 5) AS c2,
         max(lon) FILTER (WHERE pos = (3 * n + 4) // 5) AS c3, max(lon) FILTER (WHERE pos = (4 * n + 4) // 5) AS c4
  FROM v
),
b AS (
  SELECT CASE WHEN lon <= c1 THEN 1 WHEN lon <= c2 THEN 2 WHEN lon <= c3 THEN 3 WHEN lon <= c4 THEN 4 ELSE 5 END AS band, lon
  FROM v, cuts
)
SELECT CAST(r.range AS INTEGER) AS band, min(b.lon) AS lower_lon, max(b.lon) AS upper_lon, count(b.lon) AS units
FROM range(1, 6) r LEFT JOIN b ON b.band = r.range
GROUP BY r.range
