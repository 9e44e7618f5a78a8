WITH g AS (
  SELECT {area} AS area, count(*) AS units, sum({price6}) AS rev,
         count(DISTINCT product_id) AS distinct_products,
         count(*) FILTER (WHERE payment_type = 'paypal') AS paypal_units
  FROM purchases GROUP BY 1
)
SELECT area, units, CAST(round(rev, 2) AS DOUBLE) AS revenue, distinct_products, paypal_units,
       CAST((paypal_units * 20000 + units) // (2 * units) AS DOUBLE) / 100 AS paypal_pct
FROM g
