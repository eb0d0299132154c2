-- App names the mapping does not know.
WITH bronze AS ({bronze_rows})
SELECT AppName, CAST(count(*) AS BIGINT) AS row_count,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE TotalDuration > 0), 0) AS BIGINT) AS duration,
  CAST(count(DISTINCT CASE WHEN length(Contract) > 1 THEN Contract END) AS BIGINT) AS contracts
FROM bronze WHERE AppName IS NULL OR AppName NOT IN (SELECT app_name FROM app_categories)
GROUP BY AppName
