WITH b AS (SELECT product_id, count(*) AS n FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id),
short AS (SELECT b.n - s.quantity AS gap FROM stock s JOIN b ON s.product_id = b.product_id WHERE s.quantity < b.n)
SELECT (SELECT count(*) FROM stock) AS stock_rows,
       (SELECT count(DISTINCT product_id) FROM stock) AS stocked_products,
       (SELECT count(*) FROM b) AS bought_products,
       (SELECT count(*) FROM short) AS short_rows,
       (SELECT CAST(coalesce(sum(gap), 0) AS BIGINT) FROM short) AS total_shortfall,
       (SELECT count(*) FROM b WHERE product_id NOT IN (SELECT product_id FROM stock)) AS missing_products
