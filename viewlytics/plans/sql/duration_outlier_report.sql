-- Rows per duration problem; all four reasons listed.
WITH bronze AS ({bronze_rows}),
r AS (SELECT Contract, CASE WHEN TotalDuration IS NULL THEN 'null' WHEN TotalDuration = 0 THEN 'zero'
    WHEN TotalDuration < 0 THEN 'negative' WHEN TotalDuration > 86400 THEN 'over_day' END AS reason FROM bronze)
SELECT k.reason, CAST(count(r.reason) AS BIGINT) AS row_count,
  CAST(count(DISTINCT CASE WHEN length(r.Contract) > 1 THEN r.Contract END) AS BIGINT) AS contracts
FROM (VALUES ('null'), ('zero'), ('negative'), ('over_day')) k(reason) LEFT JOIN r ON r.reason = k.reason
GROUP BY k.reason
