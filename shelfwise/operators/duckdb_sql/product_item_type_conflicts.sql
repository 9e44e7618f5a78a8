WITH g AS (
  SELECT product_id, item_type, count(*) AS c FROM purchases
  WHERE product_id IS NOT NULL AND item_type IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, count(*) AS variant_count, list_sort(list(item_type)) AS item_types,
       arg_min(item_type, (-c, item_type)) AS top_item_type
FROM g GROUP BY product_id HAVING count(*) >= 2
