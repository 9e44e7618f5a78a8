WITH g AS (
  SELECT shop_id, {day} AS day, coalesce(sum({price6}), 0) AS rev
  FROM purchases WHERE purchased_at IS NOT NULL AND shop_id IS NOT NULL GROUP BY 1, 2
)
SELECT shop_id, day, CAST(round(rev, 2) AS DOUBLE) AS day_revenue,
       CAST(round(sum(rev) OVER (PARTITION BY shop_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_revenue
FROM g
