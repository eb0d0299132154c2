-- Segment moves per report day in the gold history; a first version moves from 'none'.
WITH h AS ({gold_scd2_daily}),
m AS (SELECT CAST(effective_time AS DATE) AS day,
        coalesce(lag(TypeOfCustomers) OVER (PARTITION BY Contract ORDER BY effective_time), 'none') AS from_segment,
        TypeOfCustomers AS to_segment FROM h)
SELECT day, from_segment, to_segment, CAST(count(*) AS BIGINT) AS contracts
FROM m WHERE from_segment <> to_segment GROUP BY ALL
