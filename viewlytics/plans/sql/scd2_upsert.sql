-- History after applying the staged changes on (Contract, effective_time).
WITH s AS ({scd2_changes}),
cl AS (SELECT Contract, effective_time, end_time FROM s WHERE action = 'close')
SELECT h.Contract, h.Plan, h.Region, h.Device,
  CASE WHEN cl.Contract IS NOT NULL THEN FALSE ELSE h.is_current END AS is_current, h.effective_time,
  CASE WHEN cl.Contract IS NOT NULL THEN cl.end_time ELSE h.end_time END AS end_time
FROM contract_history h LEFT JOIN cl ON h.Contract = cl.Contract AND h.effective_time = cl.effective_time
UNION ALL
SELECT Contract, Plan, Region, Device, is_current, effective_time, end_time FROM s WHERE action IN ('new', 'open')
