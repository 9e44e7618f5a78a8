SELECT file_name, CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
       CAST(sum(CASE WHEN line_no = 1 THEN copies ELSE 0 END) AS BIGINT) AS deliveries,
       count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank) AS loaded_rows,
       count(*) FILTER (WHERE NOT blank AND (NOT is_object OR bad_field)) AS corrupt_lines
FROM {rows:_purchase_line_validation}
GROUP BY file_name
