-- The 100 gold contracts with the most watch time.
SELECT CAST(row_number() OVER (ORDER BY SumDuration DESC, Contract) AS INTEGER) AS rank, Contract, SumDuration, MostWatch
FROM ({gold_table}) ORDER BY rank LIMIT 100
