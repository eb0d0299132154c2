-- Bronze rows: day from the file name (folders ignored), undated files dropped.
SELECT
  try_strptime(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d')::DATE AS "Date",
  _index AS "Index", _type AS "Type", _id AS "Id", _score AS "Score",
  _source.Contract AS Contract, _source.Mac AS Mac,
  _source.TotalDuration AS TotalDuration, _source.AppName AS AppName
FROM view_logs
WHERE try_strptime(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d') IS NOT NULL
