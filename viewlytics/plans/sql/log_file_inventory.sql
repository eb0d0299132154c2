-- Delivered files: dates from name and path, modification time, rows, lateness.
WITH f AS (
  SELECT file_path, max(file_modified) AS file_modified, CAST(count(*) AS BIGINT) AS row_count,
    try_strptime(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d')::DATE AS file_date,
    try_strptime(regexp_extract(file_path, '[0-9]{8}'), '%Y%m%d')::DATE AS first_path_date
  FROM view_logs GROUP BY file_path)
SELECT file_path, file_date, first_path_date, file_modified, row_count,
  coalesce(file_date IS NOT NULL AND min(file_modified) OVER (PARTITION BY file_date) < file_modified, FALSE) AS is_late
FROM f
