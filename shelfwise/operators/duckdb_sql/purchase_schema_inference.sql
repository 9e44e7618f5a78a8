WITH RECURSIVE objects AS (
  SELECT j FROM {rows:_purchase_line_validation} WHERE is_object
),
fields(path, v) AS (
  SELECT u.k, json_extract(o.j, '$."' || u.k || '"') FROM objects o, unnest(json_keys(o.j)) AS u(k)
  UNION ALL
  SELECT f.path || '.' || u.k, json_extract(f.v, '$."' || u.k || '"')
  FROM fields f, unnest(json_keys(f.v)) AS u(k)
  WHERE json_type(f.v) = 'OBJECT'
),
kinds AS (
  SELECT path,
         CASE json_type(v)
           WHEN 'BIGINT' THEN 'int'
           WHEN 'UBIGINT' THEN CASE WHEN TRY_CAST(v AS BIGINT) IS NULL THEN 'number' ELSE 'int' END
           WHEN 'DOUBLE' THEN 'number'
           WHEN 'HUGEINT' THEN 'number'
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array'
           ELSE 'null' END AS fam
  FROM fields
),
typed AS (
  SELECT path AS field,
         CASE WHEN count(DISTINCT fam) = 1 THEN
                CASE min(fam) WHEN 'int' THEN 'bigint' WHEN 'number' THEN 'double' WHEN 'object' THEN 'struct' ELSE min(fam) END
              WHEN count(DISTINCT fam) = 2 AND bool_and(fam IN ('int', 'number')) THEN 'double'
              ELSE 'string' END AS data_type
  FROM kinds WHERE fam <> 'null' GROUP BY path
)
SELECT t.field, t.data_type FROM typed t
WHERE NOT EXISTS (
  SELECT 1 FROM typed a
  WHERE a.data_type <> 'struct' AND starts_with(t.field, a.field || '.')
)
