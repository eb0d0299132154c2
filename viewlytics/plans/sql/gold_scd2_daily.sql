-- Gold per report day 2025-06-02 .. 2025-07-01 over the log days before it, kept as type-2 history.
WITH bronze AS ({bronze_rows}),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-02', DATE '2025-07-02', INTERVAL 1 DAY) t(d)),
r AS (SELECT b.*, m.category FROM bronze b LEFT JOIN app_categories m ON b.AppName = m.app_name
      WHERE b."Date" BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND length(b.Contract) > 1),
prof AS (
  SELECT days.d, r.Contract, max(r."Date") AS latest, count(DISTINCT r."Date") AS active,
    coalesce(sum(r.TotalDuration), 0) AS monetary,
    count(*) FILTER (WHERE r.category IS NOT NULL AND r.TotalDuration > 0) AS counted,
    CAST(coalesce(sum(r.TotalDuration) FILTER (WHERE r.category = 'TVDuration' AND r.TotalDuration > 0), 0) AS BIGINT) AS TVDuration,
    CAST(coalesce(sum(r.TotalDuration) FILTER (WHERE r.category = 'MovieDuration' AND r.TotalDuration > 0), 0) AS BIGINT) AS MovieDuration,
    CAST(coalesce(sum(r.TotalDuration) FILTER (WHERE r.category = 'SportDuration' AND r.TotalDuration > 0), 0) AS BIGINT) AS SportDuration,
    CAST(coalesce(sum(r.TotalDuration) FILTER (WHERE r.category = 'ChildDuration' AND r.TotalDuration > 0), 0) AS BIGINT) AS ChildDuration,
    CAST(coalesce(sum(r.TotalDuration) FILTER (WHERE r.category = 'RelaxDuration' AND r.TotalDuration > 0), 0) AS BIGINT) AS RelaxDuration
  FROM days JOIN r ON r."Date" < days.d GROUP BY days.d, r.Contract),
p2 AS (SELECT *, d - latest AS recency FROM prof),
q AS (SELECT d, quantile_cont(recency, 1/3) AS r1, quantile_cont(recency, 2/3) AS r2,
        quantile_cont(active, 1/3) AS f1, quantile_cont(active, 2/3) AS f2,
        quantile_cont(monetary, 1/3) AS m1, quantile_cont(monetary, 2/3) AS m2 FROM p2 GROUP BY d),
s AS (SELECT p2.*, (1 + (recency > r1)::INT + (recency > r2)::INT) * 100 + (1 + (active > f1)::INT + (active > f2)::INT) * 10
        + (1 + (monetary > m1)::INT + (monetary > m2)::INT) AS code FROM p2 JOIN q USING (d) WHERE counted > 0),
g AS (SELECT Contract, d, TVDuration, MovieDuration, SportDuration, ChildDuration, RelaxDuration,
  CASE greatest(TVDuration, MovieDuration, SportDuration, ChildDuration, RelaxDuration)
    WHEN TVDuration THEN 'TV' WHEN SportDuration THEN 'Sport' WHEN RelaxDuration THEN 'Relax'
    WHEN MovieDuration THEN 'Movie' ELSE 'Child' END AS MostWatch,
  CAST(TVDuration + MovieDuration + SportDuration + ChildDuration + RelaxDuration AS BIGINT) AS SumDuration,
  CAST(code AS BIGINT) AS RFM,
  CASE WHEN code <= 131 THEN 'lost customers' WHEN code <= 222 THEN 'potential loyalist'
       WHEN code <= 312 THEN 'loyal customers' ELSE 'champions' END AS TypeOfCustomers
  FROM s),
c AS (SELECT *, lag(struct_pack(TVDuration, MovieDuration, SportDuration, ChildDuration, RelaxDuration, MostWatch, SumDuration, RFM, TypeOfCustomers))
        OVER (PARTITION BY Contract ORDER BY d) AS prev,
      struct_pack(TVDuration, MovieDuration, SportDuration, ChildDuration, RelaxDuration, MostWatch, SumDuration, RFM, TypeOfCustomers) AS cur
      FROM g),
v AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT Contract, TVDuration, MovieDuration, SportDuration, ChildDuration, RelaxDuration, MostWatch, SumDuration, RFM, TypeOfCustomers,
  lead(d) OVER (PARTITION BY Contract ORDER BY d) IS NULL AS is_current,
  CAST(d AS TIMESTAMP) AS effective_time,
  CAST(lead(d) OVER (PARTITION BY Contract ORDER BY d) AS TIMESTAMP) AS end_time
FROM v
