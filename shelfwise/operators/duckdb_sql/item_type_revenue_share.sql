WITH g AS (SELECT item_type, CAST(sum({price6}) * 1000000 AS HUGEINT) AS u FROM purchases GROUP BY item_type),
t AS (SELECT CAST(sum({price6}) * 1000000 AS HUGEINT) AS tu FROM purchases)
SELECT item_type, CAST(round(CAST(u AS DECIMAL(38,0)) / 1000000, 2) AS DOUBLE) AS revenue,
       CASE WHEN u IS NULL OR tu IS NULL OR tu = 0 THEN NULL
            WHEN (u >= 0) = (tu > 0)
              THEN CAST((abs(u) * 20000 + abs(tu)) // (2 * abs(tu)) AS DOUBLE) / 100
            ELSE -CAST((abs(u) * 20000 + abs(tu)) // (2 * abs(tu)) AS DOUBLE) / 100 END AS revenue_percentage
FROM g, t
