-- Logged valid contracts with no row in the dimension.
WITH bronze AS ({bronze_rows})
SELECT Contract, CAST(count(*) AS BIGINT) AS row_count,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE TotalDuration > 0), 0) AS BIGINT) AS duration
FROM bronze WHERE length(Contract) > 1 AND Contract NOT IN (SELECT Contract FROM contract_history)
GROUP BY Contract
