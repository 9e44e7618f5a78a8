WITH p AS (
  SELECT *, {price6} AS price6, coalesce(location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180, false) AS placed FROM purchases
),
types AS (SELECT product_id, item_type, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, item_type) AS k
          FROM p WHERE item_type IS NOT NULL GROUP BY product_id, item_type),
prices AS (SELECT product_id, price6, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, price6) AS k
           FROM p WHERE price6 IS NOT NULL GROUP BY product_id, price6),
places AS (SELECT shop_id, location, row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, location) AS k
           FROM p WHERE placed AND shop_id NOT IN (1, 2, 3) GROUP BY shop_id, location),
filled AS (
  SELECT p.product_id, coalesce(p.item_type, t.item_type) AS item_type,
         CASE WHEN p.price6 IS NULL AND c.price6 IS NOT NULL THEN CAST(c.price6 AS DOUBLE) ELSE p.price END AS price,
         p.shop_id, p.payment_type,
         CASE WHEN NOT placed AND l.location IS NOT NULL THEN l.location ELSE p.location END AS location,
         p.purchased_at, p.file_date,
         list_filter([CASE WHEN p.item_type IS NULL AND t.item_type IS NOT NULL THEN 'item_type' END,
                      CASE WHEN p.price6 IS NULL AND c.price6 IS NOT NULL THEN 'price' END,
                      CASE WHEN NOT placed AND l.location IS NOT NULL THEN 'location' END], lambda x: x IS NOT NULL) AS filled
  FROM p LEFT JOIN types AS t ON t.product_id = p.product_id AND t.k = 1
  LEFT JOIN prices AS c ON c.product_id = p.product_id AND c.k = 1
  LEFT JOIN places AS l ON l.shop_id = p.shop_id AND l.k = 1
)
SELECT product_id, item_type, price, shop_id, payment_type, location, purchased_at, file_date, {area} AS area, filled FROM filled
