SELECT file_date, CAST(file_date - {day} AS INTEGER) AS delay_days, count(*) AS row_count,
       (file_date - {day}) > 1 AS late
FROM purchases WHERE purchased_at IS NOT NULL GROUP BY 1, 2, 4
