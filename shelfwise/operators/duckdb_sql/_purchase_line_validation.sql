SELECT file_name, line_no, line, copies, t, j,
       regexp_matches(t, '^\s*$') AS blank,
       coalesce(json_type(j) = 'OBJECT', false) AS is_object,
       coalesce(json_type(j, '$.product_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                OR (json_type(j, '$.product_id') = 'UBIGINT' AND TRY_CAST(json_extract(j, '$.product_id') AS BIGINT) IS NULL), false)
       OR coalesce(json_type(j, '$.shop_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                OR (json_type(j, '$.shop_id') = 'UBIGINT' AND TRY_CAST(json_extract(j, '$.shop_id') AS BIGINT) IS NULL), false)
       OR coalesce(json_type(j, '$.price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false)
       OR coalesce(json_type(j, '$.item_type') NOT IN ('VARCHAR', 'NULL'), false)
       OR coalesce(json_type(j, '$.payment_type') NOT IN ('VARCHAR', 'NULL'), false)
       OR coalesce(json_type(j, '$.purchased_at') <> 'NULL' AND (json_type(j, '$.purchased_at') <> 'VARCHAR'
                OR NOT regexp_matches(json_extract_string(j, '$.purchased_at'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)$')
                OR TRY_CAST(json_extract_string(j, '$.purchased_at') AS TIMESTAMPTZ) IS NULL), false)
       OR coalesce(json_type(j, '$.location') NOT IN ('OBJECT', 'NULL'), false)
       OR coalesce(json_type(j, '$.location') = 'OBJECT' AND (
                coalesce(json_type(j, '$.location.lat') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false)
             OR coalesce(json_type(j, '$.location.lon') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false)), false)
         AS bad_field
-- DuckDB's JSON reader accepts a trailing comma before } or ]; strict JSON does not
FROM (SELECT *, CASE WHEN json_valid(t) AND NOT regexp_matches(t, ',\s*[}\]]') THEN t END AS j FROM {purchase_lines})
