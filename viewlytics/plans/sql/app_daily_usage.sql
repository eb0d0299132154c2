-- Per day and logged app name: rows, duration and valid contracts.
WITH bronze AS ({bronze_rows})
SELECT "Date", AppName, CAST(count(*) AS BIGINT) AS row_count,
  CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS duration,
  CAST(count(DISTINCT CASE WHEN length(Contract) > 1 THEN Contract END) AS BIGINT) AS contracts
FROM bronze GROUP BY "Date", AppName
