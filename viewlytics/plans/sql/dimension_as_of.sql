-- Version of each contract in force at 2025-04-01 00:00.
SELECT Contract, Plan, Region, Device, effective_time FROM contract_history
WHERE effective_time <= TIMESTAMP '2025-04-01 00:00:00'
  AND (end_time IS NULL OR end_time > TIMESTAMP '2025-04-01 00:00:00')
