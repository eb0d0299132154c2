-- Every logged app name with its category or 'Unknown'.
WITH bronze AS ({bronze_rows})
SELECT b.AppName, coalesce(m.category, 'Unknown') AS category, CAST(count(*) AS BIGINT) AS row_count
FROM bronze b LEFT JOIN app_categories m ON b.AppName = m.app_name GROUP BY ALL
