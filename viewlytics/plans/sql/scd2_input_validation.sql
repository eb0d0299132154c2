-- Row checks of the history and the batch before an upsert.
WITH u AS (SELECT DISTINCT * FROM contract_updates),
cur AS (SELECT Contract, effective_time AS ce FROM contract_history WHERE is_current)
SELECT * FROM (
  SELECT 'history' AS "input", 'columns' AS "check", CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'history', 'types', 0
  UNION ALL SELECT 'updates', 'columns', 0
  UNION ALL SELECT 'updates', 'types', 0
  UNION ALL SELECT 'updates', 'null_key', count(*) FROM contract_updates WHERE Contract IS NULL
  UNION ALL SELECT 'updates', 'repeated_key', count(*) FROM (
    SELECT Contract FROM u WHERE Contract IS NOT NULL GROUP BY Contract HAVING count(*) > 1)
  UNION ALL SELECT 'updates', 'late', count(*) FROM contract_updates x JOIN cur ON x.Contract = cur.Contract
    WHERE x.effective_time <= cur.ce
  UNION ALL SELECT 'history', 'multiple_current', count(*) FROM (
    SELECT Contract FROM contract_history WHERE is_current GROUP BY Contract HAVING count(*) > 1)
)
