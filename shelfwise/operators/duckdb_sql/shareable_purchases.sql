WITH buyers AS (
    SELECT DISTINCT * FROM purchases
    WHERE (shop_id IS NULL OR shop_id IN (1, 2, 3))
      AND location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180
),
small AS (
    SELECT floor(location.lat / 0.25) AS y, floor(location.lon / 0.25) AS x
    FROM buyers GROUP BY ALL HAVING count(*) >= 10
),
after_small AS (
    SELECT * FROM buyers WHERE (floor(location.lat / 0.25), floor(location.lon / 0.25)) NOT IN (SELECT (y, x) FROM small)
),
medium AS (
    SELECT floor(location.lat) AS y, floor(location.lon) AS x
    FROM after_small GROUP BY ALL HAVING count(*) >= 10
),
after_medium AS (
    SELECT * FROM after_small WHERE (floor(location.lat), floor(location.lon)) NOT IN (SELECT (y, x) FROM medium)
),
large AS (
    SELECT floor(location.lat / 9) AS y, floor(location.lon / 9) AS x
    FROM after_medium GROUP BY ALL HAVING count(*) >= 10
),
sized AS (
    SELECT *, shop_id IS NULL OR shop_id IN (1, 2, 3) AS buyer,
        CASE
            WHEN NOT buyer OR location.lat IS NULL OR location.lon IS NULL
                OR NOT (location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180) THEN NULL
            WHEN (floor(location.lat / 0.25), floor(location.lon / 0.25)) IN (SELECT (y, x) FROM small) THEN 0.25::DOUBLE
            WHEN (floor(location.lat), floor(location.lon)) IN (SELECT (y, x) FROM medium) THEN 1
            WHEN (floor(location.lat / 9), floor(location.lon / 9)) IN (SELECT (y, x) FROM large) THEN 9
        END AS cell_degrees
    FROM purchases
)
SELECT product_id, item_type, price, shop_id, payment_type,
    CASE
        WHEN NOT buyer THEN location
        WHEN cell_degrees IS NOT NULL THEN {
            'lat': floor(location.lat / cell_degrees) * cell_degrees,
            'lon': floor(location.lon / cell_degrees) * cell_degrees
        }
    END AS location,
    purchased_at, file_date, cell_degrees
FROM sized
