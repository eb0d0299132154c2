-- RFM code as text with the report date.
SELECT Contract, CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS RFM,
  DATE '2025-07-01' AS ReportedDate
FROM ({rfm_scores})
