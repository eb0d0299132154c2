-- Rows per first failing contract-code rule.
WITH bronze AS ({bronze_rows}),
r AS (SELECT Contract, CASE
    WHEN Contract IS NULL THEN 'null'
    WHEN length(Contract) < 2 THEN 'too_short'
    WHEN regexp_matches(Contract, '^\s|\s$') THEN 'padded'
    WHEN regexp_matches(Contract, '\p{Ll}') THEN 'not_upper' END AS reason
  FROM bronze)
SELECT reason, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT Contract) + max(CASE WHEN Contract IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
FROM r WHERE reason IS NOT NULL GROUP BY reason
