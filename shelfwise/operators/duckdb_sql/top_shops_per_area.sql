SELECT area, shop_id, revenue, CAST(rank AS INTEGER) AS rank FROM (
  SELECT area, shop_id, revenue,
         row_number() OVER (PARTITION BY area ORDER BY revenue DESC NULLS LAST, shop_id ASC NULLS LAST) AS rank
  FROM (SELECT {area} AS area, shop_id, CAST(round(sum({price6}), 2) AS DOUBLE) AS revenue
        FROM purchases GROUP BY 1, 2)
) WHERE rank <= 3
