-- Interpolated tertile breaks of each scored metric and contracts per score.
WITH m AS ({rfm_metrics}),
long AS (
  SELECT 'Recency' AS metric, Recency::DOUBLE AS x FROM m
  UNION ALL SELECT 'ActiveDays', ActiveDays::DOUBLE FROM m
  UNION ALL SELECT 'Monetary', Monetary::DOUBLE FROM m
),
q AS (SELECT metric, quantile_cont(x, 1/3) AS q1, quantile_cont(x, 2/3) AS q2 FROM long GROUP BY metric)
SELECT q.metric, q.q1, q.q2,
  CAST(count(*) FILTER (WHERE x <= q1) AS BIGINT) AS n1,
  CAST(count(*) FILTER (WHERE x > q1 AND x <= q2) AS BIGINT) AS n2,
  CAST(count(*) FILTER (WHERE x > q2) AS BIGINT) AS n3
FROM long JOIN q USING (metric) GROUP BY q.metric, q.q1, q.q2
