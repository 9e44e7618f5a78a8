SELECT pid AS product_id, arg_max(qty, (file_date, file_name, line_no)) AS quantity, max(file_date) AS as_of
FROM {stock_lines} WHERE valid GROUP BY pid
