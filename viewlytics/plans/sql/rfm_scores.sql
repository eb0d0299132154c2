-- R, F, M scores and the integer RFM code per contract.
WITH m AS ({rfm_metrics}),
q AS (SELECT
  quantile_cont(Recency, 1/3) AS r1, quantile_cont(Recency, 2/3) AS r2,
  quantile_cont(ActiveDays, 1/3) AS f1, quantile_cont(ActiveDays, 2/3) AS f2,
  quantile_cont(Monetary, 1/3) AS m1, quantile_cont(Monetary, 2/3) AS m2 FROM m),
s AS (SELECT m.Contract,
  1 + (Recency > r1)::INT + (Recency > r2)::INT AS R,
  1 + (ActiveDays > f1)::INT + (ActiveDays > f2)::INT AS F,
  1 + (Monetary > m1)::INT + (Monetary > m2)::INT AS M
  FROM m, q)
SELECT Contract, R, F, M, CAST(100 * R + 10 * F + M AS BIGINT) AS RFM,
  CASE WHEN 100 * R + 10 * F + M <= 131 THEN 'lost customers'
       WHEN 100 * R + 10 * F + M <= 222 THEN 'potential loyalist'
       WHEN 100 * R + 10 * F + M <= 312 THEN 'loyal customers'
       ELSE 'champions' END AS TypeOfCustomers
FROM s
