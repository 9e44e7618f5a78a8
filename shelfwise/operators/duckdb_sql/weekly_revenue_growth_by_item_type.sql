WITH g AS (
  SELECT item_type, week_start, CAST(round(sum(p6), 2) AS DECIMAL(38,2)) AS rev FROM (
    SELECT item_type, {price6} AS p6, {day} - CAST((dayofweek({day}) + 6) % 7 AS INTEGER) AS week_start
    FROM purchases WHERE purchased_at IS NOT NULL
  ) GROUP BY 1, 2
)
SELECT a.item_type, a.week_start, CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS previous_revenue,
       CASE WHEN a.rev IS NULL OR b.rev IS NULL OR b.rev = 0 THEN NULL
            WHEN (a.rev - b.rev >= 0) = (b.rev > 0)
              THEN CAST((CAST(abs(a.rev - b.rev) * 100 AS HUGEINT) * 20000 + CAST(abs(b.rev) * 100 AS HUGEINT)) // (2 * CAST(abs(b.rev) * 100 AS HUGEINT)) AS DOUBLE) / 100
            ELSE -CAST((CAST(abs(a.rev - b.rev) * 100 AS HUGEINT) * 20000 + CAST(abs(b.rev) * 100 AS HUGEINT)) // (2 * CAST(abs(b.rev) * 100 AS HUGEINT)) AS DOUBLE) / 100
       END AS growth_pct
FROM g a LEFT JOIN g b ON a.item_type IS NOT DISTINCT FROM b.item_type AND b.week_start = a.week_start - 7
