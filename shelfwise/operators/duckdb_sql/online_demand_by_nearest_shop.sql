WITH counted AS (
  SELECT shop_id, location.lat AS lat, location.lon AS lon, count(*) AS n FROM purchases
  WHERE shop_id NOT IN (1, 2, 3) AND location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180 GROUP BY ALL
),
shops AS (
  SELECT shop_id, radians(lat) AS lat, radians(lon) AS lon
  FROM (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY n DESC, lat, lon) AS k FROM counted) WHERE k = 1
),
buyers AS (
  SELECT row_number() OVER () AS k, radians(location.lat) AS lat, radians(location.lon) AS lon, {price6} AS price
  FROM purchases WHERE shop_id IN (1, 2, 3) AND location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180
),
near AS (
  SELECT b.k, any_value(b.price) AS price, min((d, shop_id)) AS best
  FROM (
    SELECT b.k, b.price, s.shop_id,
           12742 * asin(least(1, sqrt(sin((b.lat - s.lat) / 2) ** 2 + cos(b.lat) * cos(s.lat) * sin((b.lon - s.lon) / 2) ** 2))) AS d
    FROM buyers AS b, shops AS s
  ) AS b GROUP BY b.k
)
SELECT s.shop_id, count(k) AS online_units, CAST(round(sum(price), 2) AS DOUBLE) AS online_revenue,
       avg(best[1]) AS mean_distance_km
FROM shops AS s LEFT JOIN near ON near.best[2] = s.shop_id GROUP BY s.shop_id
