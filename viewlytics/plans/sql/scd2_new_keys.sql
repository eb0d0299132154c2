-- Distinct updates whose key never appears in the history.
SELECT DISTINCT Contract, Plan, Region, Device, effective_time FROM contract_updates
WHERE Contract IS NOT NULL AND Contract NOT IN (SELECT Contract FROM contract_history)
