-- Rows, duration and distinct boxes per valid contract and day.
WITH bronze AS ({bronze_rows})
SELECT Contract, "Date", CAST(count(*) AS BIGINT) AS row_count,
  CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS duration,
  CAST(count(DISTINCT Mac) AS BIGINT) AS boxes
FROM bronze WHERE length(Contract) > 1 GROUP BY Contract, "Date"
