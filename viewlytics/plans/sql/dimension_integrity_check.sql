-- Violations of each type-2 invariant, overlap counted over explicit pairs.
WITH v AS (SELECT row_number() OVER () AS id, * FROM contract_history)
SELECT * FROM (
  SELECT 'multiple_current' AS "check", CAST(count(*) AS BIGINT) AS violations FROM (
    SELECT Contract FROM v WHERE is_current GROUP BY Contract HAVING count(*) > 1)
  UNION ALL SELECT 'current_with_end', count(*) FROM v WHERE is_current AND end_time IS NOT NULL
  UNION ALL SELECT 'ended_without_end', count(*) FROM v WHERE NOT is_current AND end_time IS NULL
  UNION ALL SELECT 'end_not_after_start', count(*) FROM v WHERE end_time IS NOT NULL AND end_time <= effective_time
  UNION ALL SELECT 'overlap', count(*) FROM v a JOIN v b ON a.Contract = b.Contract AND a.id < b.id
    WHERE (a.end_time IS NULL OR a.end_time > a.effective_time) AND (b.end_time IS NULL OR b.end_time > b.effective_time)
      AND a.effective_time < coalesce(b.end_time, TIMESTAMP '9999-12-31')
      AND b.effective_time < coalesce(a.end_time, TIMESTAMP '9999-12-31')
)
