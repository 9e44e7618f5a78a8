SELECT area, product_id, count, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT area, product_id, count(*) AS count,
         row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, product_id ASC NULLS LAST) AS rank
  FROM (SELECT product_id, {area} AS area FROM purchases)
  GROUP BY area, product_id
)
WHERE rank <= 3
ORDER BY area, rank
