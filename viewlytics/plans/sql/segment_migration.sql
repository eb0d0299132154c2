-- Contracts per (mid-month segment, month-end segment); 'none' where a contract is absent.
WITH a AS ({rfm_scores_mid_month}), b AS ({rfm_table})
SELECT coalesce(a.TypeOfCustomers, 'none') AS from_segment, coalesce(b.TypeOfCustomers, 'none') AS to_segment,
  CAST(count(*) AS BIGINT) AS contracts
FROM a FULL OUTER JOIN b ON a.Contract = b.Contract GROUP BY ALL
