-- Weekly counted watch time per category with the change from the previous week.
WITH bronze AS ({bronze_rows}),
w AS (SELECT CAST(date_trunc('week', b."Date") AS DATE) AS week, m.category,
        CAST(sum(b.TotalDuration) AS BIGINT) AS watch, CAST(count(*) AS BIGINT) AS row_count
      FROM bronze b JOIN app_categories m ON b.AppName = m.app_name
      WHERE length(b.Contract) > 1 AND b.TotalDuration > 0 GROUP BY ALL)
SELECT week, category, watch, row_count,
  CAST(watch - lag(watch) OVER (PARTITION BY category ORDER BY week) AS BIGINT) AS change
FROM w
