-- Repeated lines per delivered file.
WITH g AS (SELECT file_path, count(*) AS c FROM view_logs
  GROUP BY file_path, file_modified, _index, _type, _id, _score, _source)
SELECT file_path, CAST(sum(c) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(c) - count(*) AS BIGINT) AS repeated
FROM g GROUP BY file_path
