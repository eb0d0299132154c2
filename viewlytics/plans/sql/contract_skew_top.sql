-- The 20 valid contracts with the most rows and their share of all rows.
WITH bronze AS ({bronze_rows}),
c AS (SELECT Contract, count(*) AS row_count FROM bronze WHERE length(Contract) > 1 GROUP BY Contract)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, Contract) AS INTEGER) AS rank, Contract,
  CAST(row_count AS BIGINT) AS row_count, row_count / (SELECT count(*) FROM bronze) AS share
FROM c ORDER BY rank LIMIT 20
