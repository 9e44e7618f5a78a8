SELECT file_name, line_no, line, CASE WHEN NOT is_object THEN 'not_object' ELSE 'bad_field' END AS reason
FROM {rows:_purchase_line_validation}
WHERE NOT blank AND (NOT is_object OR bad_field)
