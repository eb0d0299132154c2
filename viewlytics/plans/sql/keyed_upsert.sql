-- Current snapshot with the latest update per key upserted.
WITH w AS (
  SELECT Contract, Plan, Region, Device, effective_time FROM (
    SELECT *, row_number() OVER (PARTITION BY Contract ORDER BY effective_time DESC,
      Plan ASC NULLS FIRST, Region ASC NULLS FIRST, Device ASC NULLS FIRST) AS rn
    FROM contract_updates WHERE Contract IS NOT NULL) WHERE rn = 1)
SELECT Contract, Plan, Region, Device, effective_time FROM contract_history
WHERE is_current AND Contract NOT IN (SELECT Contract FROM w)
UNION ALL SELECT * FROM w
