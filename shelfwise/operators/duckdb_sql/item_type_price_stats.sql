WITH g AS (
  SELECT item_type, count(*) AS units, count({price6}) AS priced_units,
         min({price6}) AS mn, max({price6}) AS mx, CAST(sum({price6}) * 1000000 AS HUGEINT) AS u
  FROM purchases GROUP BY item_type
)
SELECT item_type, units, priced_units, CAST(mn AS DOUBLE) AS min_price, CAST(mx AS DOUBLE) AS max_price,
       CASE WHEN priced_units = 0 THEN NULL
            WHEN u >= 0 THEN CAST((u * 2 + priced_units * 10000) // (2 * priced_units * 10000) AS DOUBLE) / 100
            ELSE -CAST((-u * 2 + priced_units * 10000) // (2 * priced_units * 10000) AS DOUBLE) / 100 END AS avg_price
FROM g
