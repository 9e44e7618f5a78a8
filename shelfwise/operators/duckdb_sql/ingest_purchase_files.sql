SELECT file_name, line_no,
  CASE WHEN is_object AND json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.product_id') AS BIGINT) END AS product_id,
  CASE WHEN is_object AND json_type(j, '$.item_type') = 'VARCHAR' THEN json_extract_string(j, '$.item_type') END AS item_type,
  CASE WHEN is_object AND json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
  CASE WHEN is_object AND json_type(j, '$.shop_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.shop_id') AS BIGINT) END AS shop_id,
  CASE WHEN is_object AND json_type(j, '$.payment_type') = 'VARCHAR' THEN json_extract_string(j, '$.payment_type') END AS payment_type,
  CASE WHEN is_object AND json_type(j, '$.location') = 'OBJECT' THEN struct_pack(
      lat := CASE WHEN json_type(j, '$.location.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.location.lat') AS DOUBLE) END,
      lon := CASE WHEN json_type(j, '$.location.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.location.lon') AS DOUBLE) END) END AS location,
  CASE WHEN is_object AND json_type(j, '$.purchased_at') = 'VARCHAR'
            AND regexp_matches(json_extract_string(j, '$.purchased_at'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)$')
       THEN TRY_CAST(json_extract_string(j, '$.purchased_at') AS TIMESTAMPTZ) END AS purchased_at,
  CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
  (NOT is_object OR bad_field) AS corrupt
FROM {rows:_purchase_line_validation}
WHERE NOT blank
