-- Playbacks running at each moment at which one starts, and at the start of each hour; the first moment with the most.
WITH once AS (
  SELECT DISTINCT play_id, started_at AS s, ended_at AS e FROM playbacks WHERE ended_at > started_at
), hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2025-06-30 23:00:00', INTERVAL 1 HOUR)) AS hour
), moments AS (
  SELECT hour, hour AS t FROM hours UNION SELECT date_trunc('hour', s), s FROM once WHERE s BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-06-30 23:59:59.999999'
), begun AS (
  SELECT s, sum(count(*)) OVER (ORDER BY s) AS n FROM once GROUP BY s
), ended AS (
  SELECT e, sum(count(*)) OVER (ORDER BY e) AS n FROM once GROUP BY e
), running AS (
  SELECT hour, t, coalesce(begun.n, 0) - coalesce(ended.n, 0) AS n FROM moments ASOF LEFT JOIN begun ON t >= s ASOF LEFT JOIN ended ON t >= e
)
SELECT hour, CAST(max(n) AS BIGINT) AS peak, CASE WHEN max(n) > 0 THEN arg_min(t, (-n, t)) END AS peak_at FROM running GROUP BY hour
