-- Every bronze row of the contracts that have an update on 15 June.
SELECT * FROM ({bronze_rows}) WHERE Contract IN (SELECT Contract FROM contract_updates WHERE CAST(effective_time AS DATE) = DATE '2025-06-15')
