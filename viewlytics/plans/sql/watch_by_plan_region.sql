-- Gold watch time by the current plan and region.
SELECT h.Plan, h.Region, h.Contract IS NOT NULL AS has_version,
  CAST(count(*) AS BIGINT) AS contracts, CAST(sum(g.SumDuration) AS BIGINT) AS watch
FROM ({gold_table}) g LEFT JOIN (SELECT * FROM contract_history WHERE is_current) h ON g.Contract = h.Contract
GROUP BY ALL
