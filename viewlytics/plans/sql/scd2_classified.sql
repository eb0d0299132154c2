-- Distinct updates that pass the batch rules, with the key's current version.
WITH u AS (SELECT DISTINCT Contract, Plan, Region, Device, effective_time FROM contract_updates),
n AS (SELECT Contract, count(*) AS n FROM u GROUP BY Contract),
cur AS (SELECT Contract, Plan AS cp, Region AS cr, Device AS cd, effective_time AS ce FROM contract_history WHERE is_current)
SELECT u.*, cur.cp, cur.cr, cur.cd, cur.ce,
  (u.Plan IS DISTINCT FROM cur.cp OR u.Region IS DISTINCT FROM cur.cr OR u.Device IS DISTINCT FROM cur.cd) AS changed
FROM u JOIN n ON u.Contract = n.Contract LEFT JOIN cur ON u.Contract = cur.Contract
WHERE n.n = 1 AND (cur.ce IS NULL OR u.effective_time > cur.ce)
