-- Recency, active days, frequency and monetary per valid contract of June 2025.
WITH bronze AS ({bronze_rows})
SELECT Contract, max("Date") AS LatestDate,
  CAST(DATE '2025-07-01' - max("Date") AS INTEGER) AS Recency,
  CAST(count(DISTINCT "Date") AS BIGINT) AS ActiveDays,
  round(count(DISTINCT "Date") / 30.0 * 100, 2) AS Frequency,
  CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS Monetary
FROM bronze
WHERE "Date" BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND length(Contract) > 1
GROUP BY Contract
