-- Playbacks of one box joined while pauses last at most 30 minutes; watched is the length of their union.
WITH once AS (
  SELECT DISTINCT play_id, Contract, Mac, AppName, started_at AS s, greatest(started_at, ended_at) AS e
  FROM playbacks WHERE length(Contract) > 1 AND Mac IS NOT NULL
), placed AS (
  SELECT *, max(e) OVER (PARTITION BY Contract, Mac ORDER BY s, e, play_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM once
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR s > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY Contract, Mac ORDER BY s, e, play_id) AS n,
    greatest(0, epoch_us(e) - epoch_us(greatest(s, before))) AS ran
  FROM placed
)
SELECT Contract, Mac, min(s) AS session_start, max(e) AS session_end, count(*) AS playbacks, count(DISTINCT AppName) AS apps,
  CAST(sum(ran) / 1e6 AS DOUBLE) AS watched
FROM numbered GROUP BY Contract, Mac, n
