-- Class weights balancing the train labels.
WITH r AS (SELECT id, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6, y, loaded_at FROM credit_raw),
o AS (SELECT row_number() OVER (ORDER BY id, loaded_at, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, y) - 1 AS position, * FROM r),
n AS (SELECT count(*)::DOUBLE AS n FROM r),
b AS (SELECT CAST(floor(n * 0.7::DOUBLE) AS BIGINT) AS a,
             CAST(floor(n * 0.7::DOUBLE) AS BIGINT) + CAST(floor(n * 0.15::DOUBLE) AS BIGINT) AS b FROM n),
t AS (
  SELECT position, CASE WHEN position < a THEN 'train' WHEN position < b THEN 'validation'
                        ELSE 'test' END AS split, id, loaded_at, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, y
  FROM o CROSS JOIN b)
, l AS (SELECT CAST(trim(y) AS INTEGER) AS label FROM t WHERE split = 'train' AND y IS NOT NULL),
c AS (SELECT label, count(*) AS "rows" FROM l GROUP BY label)
SELECT label, "rows", (SELECT sum("rows") FROM c)::DOUBLE / ((SELECT count(*) FROM c) * "rows") AS weight FROM c
