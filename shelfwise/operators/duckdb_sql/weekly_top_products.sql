SELECT week_start, product_id, units, CAST(rank AS INTEGER) AS rank FROM (
  SELECT week_start, product_id, count(*) AS units,
         row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, product_id ASC NULLS LAST) AS rank
  FROM (SELECT product_id, {day} - CAST((dayofweek({day}) + 6) % 7 AS INTEGER) AS week_start
        FROM purchases WHERE purchased_at IS NOT NULL)
  GROUP BY week_start, product_id
) WHERE rank <= 10
