-- Distinct bronze rows with cleaned codes and possible durations, with category and the version in force at midnight.
WITH clean AS (
  SELECT "Date", Id, translate(trim(Contract, chr(32) || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS Contract, Mac,
    translate(trim(AppName, chr(32) || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS AppName, TotalDuration
  FROM (SELECT DISTINCT * FROM ({bronze_rows}))
), versions AS (
  SELECT d."Date", d.Contract, h.Plan, h.Region
  FROM (SELECT DISTINCT "Date", Contract FROM clean) d
  JOIN contract_history h ON h.Contract = d.Contract AND h.effective_time <= d."Date" AND (h.end_time IS NULL OR h.end_time > d."Date")
  QUALIFY row_number() OVER (PARTITION BY d."Date", d.Contract ORDER BY h.effective_time DESC) = 1
)
SELECT c."Date", Id, c.Contract, Mac, AppName, a.category, TotalDuration, v.Plan, v.Region
FROM clean c LEFT JOIN app_categories a ON c.AppName = a.app_name LEFT JOIN versions v ON v."Date" = c."Date" AND v.Contract = c.Contract
WHERE length(c.Contract) > 1 AND TotalDuration BETWEEN 1 AND 86400
