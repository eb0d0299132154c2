-- Distinct valid contracts per day.
WITH bronze AS ({bronze_rows})
SELECT "Date", CAST(count(DISTINCT Contract) AS BIGINT) AS active
FROM bronze WHERE length(Contract) > 1 GROUP BY "Date"
