SELECT product_id, item_type, purchase_count, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT product_id, item_type, count(*) AS purchase_count,
         row_number() OVER (PARTITION BY item_type ORDER BY count(*) DESC, product_id ASC NULLS LAST) AS rank
  FROM purchases
  GROUP BY item_type, product_id
)
WHERE rank <= 3
