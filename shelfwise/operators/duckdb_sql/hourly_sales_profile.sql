WITH g AS (
  SELECT CAST(((epoch_us(purchased_at) // 3600000000) % 24 + 24) % 24 AS INTEGER) AS hour_of_day,
         count(*) AS units, sum({price6}) AS rev
  FROM purchases WHERE purchased_at IS NOT NULL GROUP BY 1
)
SELECT CAST(h.range AS INTEGER) AS hour_of_day, coalesce(g.units, 0) AS units,
       coalesce(CAST(round(g.rev, 2) AS DOUBLE), 0.0) AS revenue
FROM range(24) h LEFT JOIN g ON g.hour_of_day = h.range
