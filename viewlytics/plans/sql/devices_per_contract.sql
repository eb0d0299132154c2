-- Boxes per contract and how many of them other contracts use.
WITH bronze AS ({bronze_rows}),
r AS (SELECT Contract, Mac FROM bronze WHERE length(Contract) > 1 AND Mac IS NOT NULL),
users AS (SELECT Mac, count(DISTINCT Contract) AS n FROM r GROUP BY Mac),
pairs AS (SELECT Contract, Mac, count(*) AS c FROM r GROUP BY Contract, Mac)
SELECT p.Contract, CAST(count(*) AS BIGINT) AS boxes,
  CAST(count(*) FILTER (WHERE u.n > 1) AS BIGINT) AS shared_boxes,
  CAST(sum(p.c) AS BIGINT) AS row_count
FROM pairs p JOIN users u USING (Mac) GROUP BY p.Contract
