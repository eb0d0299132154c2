-- Gold contracts and watch time per segment and most-watched category.
SELECT TypeOfCustomers, MostWatch, CAST(count(*) AS BIGINT) AS contracts,
  CAST(sum(SumDuration) AS BIGINT) AS watch, sum(SumDuration) / count(*) AS avg_watch
FROM ({gold_table}) GROUP BY TypeOfCustomers, MostWatch
