SELECT f.file_name, CAST(regexp_extract(f.file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
       count(l.line_no) AS data_lines,
       count(l.line_no) FILTER (WHERE l.blank) AS blank_lines,
       count(l.line_no) FILTER (WHERE l.valid) AS valid_lines,
       count(l.line_no) FILTER (WHERE NOT l.blank AND NOT l.valid) AS rejected_lines,
       count(DISTINCT l.pid) FILTER (WHERE l.valid) AS products
FROM (SELECT DISTINCT file_name FROM stock_files) f LEFT JOIN {stock_lines} l ON l.file_name = f.file_name
GROUP BY f.file_name
