-- Rows, nulls and distinct values of every bronze column.
WITH bronze AS ({bronze_rows})
SELECT * FROM (
  SELECT 'Date' AS "column", count(*) AS row_count, count(*) - count("Date") AS nulls, count(DISTINCT "Date") AS distinct_values FROM bronze
  UNION ALL SELECT 'Index', count(*), count(*) - count("Index"), count(DISTINCT "Index") FROM bronze
  UNION ALL SELECT 'Type', count(*), count(*) - count("Type"), count(DISTINCT "Type") FROM bronze
  UNION ALL SELECT 'Id', count(*), count(*) - count(Id), count(DISTINCT Id) FROM bronze
  UNION ALL SELECT 'Score', count(*), count(*) - count(Score), count(DISTINCT Score) FROM bronze
  UNION ALL SELECT 'Contract', count(*), count(*) - count(Contract), count(DISTINCT Contract) FROM bronze
  UNION ALL SELECT 'Mac', count(*), count(*) - count(Mac), count(DISTINCT Mac) FROM bronze
  UNION ALL SELECT 'TotalDuration', count(*), count(*) - count(TotalDuration), count(DISTINCT TotalDuration) FROM bronze
  UNION ALL SELECT 'AppName', count(*), count(*) - count(AppName), count(DISTINCT AppName) FROM bronze
)
