-- Exact numbers of contracts active in one day or week, and in a later one too.
WITH active AS (
  SELECT DISTINCT 'day' AS unit, "Date" AS start, Contract FROM ({bronze_rows}) WHERE length(Contract) > 1 AND "Date" BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  UNION
  SELECT DISTINCT 'week', CAST(date_trunc('week', "Date") AS DATE), Contract FROM ({bronze_rows})
  WHERE length(Contract) > 1 AND "Date" BETWEEN DATE '2025-06-02' AND DATE '2025-06-29'
), sizes AS (SELECT unit, start, count(*) AS n FROM active GROUP BY ALL), both_in AS (
  SELECT a.unit, a.start AS a, b.start AS b, count(*) AS n FROM active a JOIN active b ON a.unit = b.unit AND a.Contract = b.Contract AND a.start < b.start GROUP BY ALL
)
SELECT f.unit, f.start AS from_start, t.start AS to_start, CAST(f.n AS DOUBLE) AS active, CAST(coalesce(both_in.n, 0) AS DOUBLE) AS retained
FROM sizes f JOIN sizes t ON f.unit = t.unit AND f.start < t.start LEFT JOIN both_in ON both_in.unit = f.unit AND a = f.start AND b = t.start
