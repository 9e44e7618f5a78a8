SELECT shop_id, product_id, units, CAST(rank AS INTEGER) AS rank FROM (
  SELECT shop_id, product_id, count(*) AS units,
         row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, product_id ASC NULLS LAST) AS rank
  FROM purchases GROUP BY shop_id, product_id
) WHERE rank <= 3
