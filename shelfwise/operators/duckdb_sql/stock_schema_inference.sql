WITH l AS (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM stock_files),
h AS (SELECT string_split(min(t), ',') AS parts FROM l WHERE line_no = 1),
cols AS (SELECT unnest(parts) AS column_name, generate_subscripts(parts, 1) AS position FROM h),
vals AS (
  SELECT unnest(string_split(t, ',')) AS value, generate_subscripts(string_split(t, ','), 1) AS position
  FROM l WHERE line_no <> 1 AND t <> ''
),
stats AS (
  SELECT position,
         bool_and(regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS INTEGER) IS NOT NULL) AS i32,
         bool_and(regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS i64,
         bool_and(regexp_matches(value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS dec
  FROM vals WHERE value <> '' GROUP BY position
)
SELECT c.column_name, CAST(c.position AS INTEGER) AS position,
       CASE WHEN s.i32 THEN 'int' WHEN s.i64 THEN 'bigint' WHEN s.dec THEN 'double' ELSE 'string' END AS data_type
FROM cols c LEFT JOIN stats s ON s.position = c.position
