SELECT 'top_products' AS analysis, (SELECT count(*) FROM {rows:top_products}) AS row_count
UNION ALL SELECT 'item_type_share', (SELECT count(*) FROM {rows:item_type_share})
UNION ALL SELECT 'top_products_per_item_type', (SELECT count(*) FROM {rows:top_products_per_item_type})
UNION ALL SELECT 'products_above_average_price', (SELECT count(*) FROM {rows:products_above_average_price})
UNION ALL SELECT 'top_shop_by_units', (SELECT count(*) FROM {rows:top_shop_by_units})
UNION ALL SELECT 'top_shop_by_revenue', (SELECT count(*) FROM {rows:top_shop_by_revenue})
UNION ALL SELECT 'purchases_with_area', (SELECT count(*) FROM purchases)
UNION ALL SELECT 'top_area_for_paypal', (SELECT count(*) FROM {rows:top_area_for_paypal})
UNION ALL SELECT 'top_products_per_area', (SELECT count(*) FROM {rows:top_products_per_area})
UNION ALL SELECT 'lowest_revenue_area', (SELECT count(*) FROM {rows:lowest_revenue_area})
UNION ALL SELECT 'insufficient_stock', (SELECT count(*) FROM {rows:insufficient_stock})
