-- Distinct updates paired with the current version they change.
WITH u AS (SELECT DISTINCT Contract, Plan, Region, Device, effective_time FROM contract_updates WHERE Contract IS NOT NULL)
SELECT u.Contract, h.Plan AS Plan_old, h.Region AS Region_old, h.Device AS Device_old, h.effective_time AS effective_time_old,
  u.Plan AS Plan_new, u.Region AS Region_new, u.Device AS Device_new, u.effective_time AS effective_time_new
FROM u JOIN contract_history h ON u.Contract = h.Contract AND h.is_current
WHERE u.Plan IS DISTINCT FROM h.Plan OR u.Region IS DISTINCT FROM h.Region OR u.Device IS DISTINCT FROM h.Device
