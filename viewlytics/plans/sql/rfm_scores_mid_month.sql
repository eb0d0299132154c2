-- RFM segment per contract over 2025-06-01 .. 2025-06-15, reported on 2025-06-16.
WITH bronze AS ({bronze_rows}),
m AS (SELECT Contract, CAST(DATE '2025-06-16' - max("Date") AS INTEGER) AS Recency,
        count(DISTINCT "Date") AS ActiveDays, coalesce(sum(TotalDuration), 0) AS Monetary
      FROM bronze WHERE "Date" BETWEEN DATE '2025-06-01' AND DATE '2025-06-15' AND length(Contract) > 1 GROUP BY Contract),
q AS (SELECT quantile_cont(Recency, 1/3) AS r1, quantile_cont(Recency, 2/3) AS r2,
        quantile_cont(ActiveDays, 1/3) AS f1, quantile_cont(ActiveDays, 2/3) AS f2,
        quantile_cont(Monetary, 1/3) AS m1, quantile_cont(Monetary, 2/3) AS m2 FROM m),
s AS (SELECT Contract, (1 + (Recency > r1)::INT + (Recency > r2)::INT) * 100 + (1 + (ActiveDays > f1)::INT + (ActiveDays > f2)::INT) * 10
        + (1 + (Monetary > m1)::INT + (Monetary > m2)::INT) AS code FROM m, q)
SELECT Contract, CASE WHEN code <= 131 THEN 'lost customers' WHEN code <= 222 THEN 'potential loyalist'
  WHEN code <= 312 THEN 'loyal customers' ELSE 'champions' END AS TypeOfCustomers FROM s
