SELECT payment_type, area, units FROM (
  SELECT payment_type, area, units,
         row_number() OVER (PARTITION BY payment_type ORDER BY units DESC, area) AS rn
  FROM (SELECT payment_type, {area} AS area, count(*) AS units
        FROM purchases WHERE payment_type IS NOT NULL GROUP BY 1, 2)
) WHERE rn = 1
