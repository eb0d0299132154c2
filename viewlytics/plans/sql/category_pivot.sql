-- Watch time per contract and category over June 2025.
WITH bronze AS ({bronze_rows}),
counted AS (
  SELECT b.Contract, b.TotalDuration, m.category
  FROM bronze b JOIN app_categories m ON b.AppName = m.app_name
  WHERE b."Date" BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
    AND length(b.Contract) > 1 AND b.TotalDuration > 0
)
SELECT Contract,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE category = 'TVDuration'), 0) AS BIGINT) AS TVDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE category = 'MovieDuration'), 0) AS BIGINT) AS MovieDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE category = 'SportDuration'), 0) AS BIGINT) AS SportDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE category = 'ChildDuration'), 0) AS BIGINT) AS ChildDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE category = 'RelaxDuration'), 0) AS BIGINT) AS RelaxDuration
FROM counted GROUP BY Contract
