WITH g AS (
  SELECT shop_id, count(*) AS units, CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue
  FROM purchases GROUP BY shop_id
)
SELECT shop_id, units, revenue,
       CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS units_rank,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
