-- Per day and category: counted watch time, rows and distinct contracts.
WITH bronze AS ({bronze_rows})
SELECT b."Date", m.category, CAST(sum(b.TotalDuration) AS BIGINT) AS watch,
  CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT b.Contract) AS BIGINT) AS contracts
FROM bronze b JOIN app_categories m ON b.AppName = m.app_name
WHERE length(b.Contract) > 1 AND b.TotalDuration > 0
GROUP BY b."Date", m.category
