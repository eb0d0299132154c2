-- Counted watch time by the plan in force at the start of the viewing day.
WITH bronze AS ({bronze_rows}),
c AS (SELECT b.* FROM bronze b JOIN app_categories m ON b.AppName = m.app_name
      WHERE length(b.Contract) > 1 AND b.TotalDuration > 0)
SELECT h.Plan, h.Contract IS NOT NULL AS has_version,
  CAST(count(*) AS BIGINT) AS row_count, CAST(sum(c.TotalDuration) AS BIGINT) AS watch
FROM c LEFT JOIN contract_history h ON c.Contract = h.Contract
  AND h.effective_time <= CAST(c."Date" AS TIMESTAMP)
  AND (h.end_time IS NULL OR h.end_time > CAST(c."Date" AS TIMESTAMP))
GROUP BY ALL
