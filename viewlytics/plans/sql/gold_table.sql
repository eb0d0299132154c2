-- Gold rows: silver, the total, RFM code, segment and validity columns.
SELECT s.Contract, s.TVDuration, s.MovieDuration, s.SportDuration, s.ChildDuration, s.RelaxDuration,
  s.MostWatch,
  CAST(s.TVDuration + s.MovieDuration + s.SportDuration + s.ChildDuration + s.RelaxDuration AS BIGINT) AS SumDuration,
  r.RFM, r.TypeOfCustomers, TRUE AS is_current,
  TIMESTAMP '2025-07-01 00:00:00' AS effective_time, CAST(NULL AS TIMESTAMP) AS end_time
FROM ({silver_table}) s JOIN ({rfm_table}) r USING (Contract)
