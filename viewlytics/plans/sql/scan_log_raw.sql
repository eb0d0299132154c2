-- Nested records tagged with the date text of their file name.
SELECT nullif(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '[0-9]{8}'), '') AS "Date",
  _index, _type, _id, _score, _source FROM view_logs
