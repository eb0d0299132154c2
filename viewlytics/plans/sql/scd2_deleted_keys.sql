-- Current versions whose key the batch does not mention.
SELECT Contract, Plan, Region, Device, effective_time FROM contract_history
WHERE is_current AND Contract NOT IN (SELECT Contract FROM contract_updates WHERE Contract IS NOT NULL)
