-- Counted rows with their contract's current plan and region, in all eight groupings.
SELECT grouping(Plan) = 0 AS by_plan, grouping(Region) = 0 AS by_region, grouping(category) = 0 AS by_category, Plan, Region, category,
  count(DISTINCT Contract) AS contracts, CAST(sum(TotalDuration) AS BIGINT) AS watch
FROM ({counted_month}) LEFT JOIN (
  SELECT Contract, Plan, Region FROM contract_history WHERE is_current QUALIFY row_number() OVER (PARTITION BY Contract ORDER BY effective_time DESC) = 1
) USING (Contract)
GROUP BY CUBE (Plan, Region, category)
