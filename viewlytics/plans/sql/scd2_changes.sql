-- Staged type-2 rows: new keys, opened and closed versions.
WITH c AS ({scd2_classified})
SELECT 'new' AS action, Contract, Plan, Region, Device, TRUE AS is_current, effective_time, CAST(NULL AS TIMESTAMP) AS end_time
FROM c WHERE ce IS NULL
UNION ALL
SELECT 'open', Contract, Plan, Region, Device, TRUE, effective_time, CAST(NULL AS TIMESTAMP) FROM c WHERE ce IS NOT NULL AND changed
UNION ALL
SELECT 'close', Contract, cp, cr, cd, FALSE, ce, effective_time FROM c WHERE ce IS NOT NULL AND changed
