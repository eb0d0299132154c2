-- Valid JSON log lines of dated files as bronze rows, with DuckDB's JSON type checks.
WITH l AS (
  SELECT file_path, line_no, line,
    try_strptime(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d')::DATE AS "Date"
  FROM log_lines),
ok AS (
  SELECT * FROM l
  WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_type(line, '$._index') IN ('VARCHAR', 'NULL'), TRUE)
    AND coalesce(json_type(line, '$._type') IN ('VARCHAR', 'NULL'), TRUE)
    AND coalesce(json_type(line, '$._id') IN ('VARCHAR', 'NULL'), TRUE)
    AND coalesce(json_type(line, '$._score') IN ('BIGINT', 'UBIGINT', 'NULL'), TRUE)
    AND coalesce(json_type(line, '$._source') IN ('OBJECT', 'NULL'), TRUE)
    AND coalesce(json_type(line, '$._source.Contract') IN ('VARCHAR', 'NULL'), TRUE)
    AND coalesce(json_type(line, '$._source.Mac') IN ('VARCHAR', 'NULL'), TRUE)
    AND coalesce(json_type(line, '$._source.TotalDuration') IN ('BIGINT', 'UBIGINT', 'NULL'), TRUE)
    AND coalesce(json_type(line, '$._source.AppName') IN ('VARCHAR', 'NULL'), TRUE)
    AND "Date" IS NOT NULL)
SELECT file_path, line_no, "Date",
  json_extract_string(line, '$._index') AS "Index", json_extract_string(line, '$._type') AS "Type",
  json_extract_string(line, '$._id') AS "Id", CAST(json_extract(line, '$._score') AS BIGINT) AS "Score",
  json_extract_string(line, '$._source.Contract') AS Contract, json_extract_string(line, '$._source.Mac') AS Mac,
  CAST(json_extract(line, '$._source.TotalDuration') AS BIGINT) AS TotalDuration,
  json_extract_string(line, '$._source.AppName') AS AppName
FROM ok
