-- Contracts with rows in 2025-06-01..15 and none in 2025-06-16..30, with their mid-month segment.
WITH bronze AS ({bronze_rows}),
e AS (SELECT Contract, max("Date") AS LatestDate, CAST(count(*) AS BIGINT) AS row_count,
        CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS duration
      FROM bronze WHERE length(Contract) > 1 AND "Date" BETWEEN DATE '2025-06-01' AND DATE '2025-06-15' GROUP BY Contract),
l AS (SELECT DISTINCT Contract FROM bronze WHERE length(Contract) > 1 AND "Date" BETWEEN DATE '2025-06-16' AND DATE '2025-06-30')
SELECT e.Contract, e.LatestDate, e.row_count, e.duration, s.TypeOfCustomers
FROM e LEFT JOIN ({rfm_scores_mid_month}) s ON e.Contract = s.Contract
WHERE e.Contract NOT IN (SELECT Contract FROM l)
