-- Missing values per column, for columns that have any.
WITH r AS (SELECT id, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6, y, loaded_at FROM credit_raw),
k AS (SELECT
  count(*) FILTER (WHERE (id IS NULL OR (CAST(id AS VARCHAR) IN ('nan', '-nan')))) AS c0,
  count(*) FILTER (WHERE (LIMIT_BAL IS NULL OR (CAST(LIMIT_BAL AS VARCHAR) IN ('nan', '-nan')))) AS c1,
  count(*) FILTER (WHERE (SEX IS NULL OR (CAST(SEX AS VARCHAR) IN ('nan', '-nan')))) AS c2,
  count(*) FILTER (WHERE (EDUCATION IS NULL OR (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan')))) AS c3,
  count(*) FILTER (WHERE (MARRIAGE IS NULL OR (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan')))) AS c4,
  count(*) FILTER (WHERE (AGE IS NULL OR (CAST(AGE AS VARCHAR) IN ('nan', '-nan')))) AS c5,
  count(*) FILTER (WHERE (PAY_0 IS NULL OR (CAST(PAY_0 AS VARCHAR) IN ('nan', '-nan')))) AS c6,
  count(*) FILTER (WHERE (PAY_2 IS NULL OR (CAST(PAY_2 AS VARCHAR) IN ('nan', '-nan')))) AS c7,
  count(*) FILTER (WHERE (PAY_3 IS NULL OR (CAST(PAY_3 AS VARCHAR) IN ('nan', '-nan')))) AS c8,
  count(*) FILTER (WHERE (PAY_4 IS NULL OR (CAST(PAY_4 AS VARCHAR) IN ('nan', '-nan')))) AS c9,
  count(*) FILTER (WHERE (PAY_5 IS NULL OR (CAST(PAY_5 AS VARCHAR) IN ('nan', '-nan')))) AS c10,
  count(*) FILTER (WHERE (PAY_6 IS NULL OR (CAST(PAY_6 AS VARCHAR) IN ('nan', '-nan')))) AS c11,
  count(*) FILTER (WHERE (BILL_AMT1 IS NULL OR (CAST(BILL_AMT1 AS VARCHAR) IN ('nan', '-nan')))) AS c12,
  count(*) FILTER (WHERE (BILL_AMT2 IS NULL OR (CAST(BILL_AMT2 AS VARCHAR) IN ('nan', '-nan')))) AS c13,
  count(*) FILTER (WHERE (BILL_AMT3 IS NULL OR (CAST(BILL_AMT3 AS VARCHAR) IN ('nan', '-nan')))) AS c14,
  count(*) FILTER (WHERE (BILL_AMT4 IS NULL OR (CAST(BILL_AMT4 AS VARCHAR) IN ('nan', '-nan')))) AS c15,
  count(*) FILTER (WHERE (BILL_AMT5 IS NULL OR (CAST(BILL_AMT5 AS VARCHAR) IN ('nan', '-nan')))) AS c16,
  count(*) FILTER (WHERE (BILL_AMT6 IS NULL OR (CAST(BILL_AMT6 AS VARCHAR) IN ('nan', '-nan')))) AS c17,
  count(*) FILTER (WHERE (PAY_AMT1 IS NULL OR (CAST(PAY_AMT1 AS VARCHAR) IN ('nan', '-nan')))) AS c18,
  count(*) FILTER (WHERE (PAY_AMT2 IS NULL OR (CAST(PAY_AMT2 AS VARCHAR) IN ('nan', '-nan')))) AS c19,
  count(*) FILTER (WHERE (PAY_AMT3 IS NULL OR (CAST(PAY_AMT3 AS VARCHAR) IN ('nan', '-nan')))) AS c20,
  count(*) FILTER (WHERE (PAY_AMT4 IS NULL OR (CAST(PAY_AMT4 AS VARCHAR) IN ('nan', '-nan')))) AS c21,
  count(*) FILTER (WHERE (PAY_AMT5 IS NULL OR (CAST(PAY_AMT5 AS VARCHAR) IN ('nan', '-nan')))) AS c22,
  count(*) FILTER (WHERE (PAY_AMT6 IS NULL OR (CAST(PAY_AMT6 AS VARCHAR) IN ('nan', '-nan')))) AS c23,
  count(*) FILTER (WHERE y IS NULL) AS c24,
  count(*) FILTER (WHERE loaded_at IS NULL) AS c25,
  count(*) FILTER (WHERE NOT (CAST(LIMIT_BAL AS VARCHAR) IN ('nan', '-nan')) AND LIMIT_BAL < 0) AS c26,
  count(*) FILTER (WHERE NOT (CAST(AGE AS VARCHAR) IN ('nan', '-nan')) AND AGE < 18) AS c27,
  count(*) FILTER (WHERE NOT (CAST(AGE AS VARCHAR) IN ('nan', '-nan')) AND AGE > 150) AS c28,
  count(*) FILTER (WHERE ((SEX IS NULL OR (CAST(SEX AS VARCHAR) IN ('nan', '-nan'))) OR SEX NOT IN (1, 2))) AS c29,
  count(*) FILTER (WHERE ((EDUCATION IS NULL OR (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan'))) OR EDUCATION NOT IN (0, 1, 2, 3, 4, 5, 6))) AS c30,
  count(*) FILTER (WHERE ((MARRIAGE IS NULL OR (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan'))) OR MARRIAGE NOT IN (0, 1, 2, 3))) AS c31,
  count(*) FILTER (WHERE NOT (CAST(PAY_0 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_0 < -2 OR PAY_0 > 9)) AS c32,
  count(*) FILTER (WHERE NOT (CAST(PAY_2 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_2 < -2 OR PAY_2 > 9)) AS c33,
  count(*) FILTER (WHERE NOT (CAST(PAY_3 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_3 < -2 OR PAY_3 > 9)) AS c34,
  count(*) FILTER (WHERE NOT (CAST(PAY_4 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_4 < -2 OR PAY_4 > 9)) AS c35,
  count(*) FILTER (WHERE NOT (CAST(PAY_5 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_5 < -2 OR PAY_5 > 9)) AS c36,
  count(*) FILTER (WHERE NOT (CAST(PAY_6 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_6 < -2 OR PAY_6 > 9)) AS c37
FROM r),
f AS (
SELECT 'missing' AS rule, 'id' AS "column", c0 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'LIMIT_BAL' AS "column", c1 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'SEX' AS "column", c2 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'EDUCATION' AS "column", c3 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'MARRIAGE' AS "column", c4 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'AGE' AS "column", c5 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_0' AS "column", c6 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_2' AS "column", c7 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_3' AS "column", c8 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_4' AS "column", c9 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_5' AS "column", c10 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_6' AS "column", c11 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'BILL_AMT1' AS "column", c12 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'BILL_AMT2' AS "column", c13 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'BILL_AMT3' AS "column", c14 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'BILL_AMT4' AS "column", c15 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'BILL_AMT5' AS "column", c16 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'BILL_AMT6' AS "column", c17 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_AMT1' AS "column", c18 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_AMT2' AS "column", c19 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_AMT3' AS "column", c20 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_AMT4' AS "column", c21 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_AMT5' AS "column", c22 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'PAY_AMT6' AS "column", c23 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'y' AS "column", c24 AS violations FROM k
UNION ALL SELECT 'missing' AS rule, 'loaded_at' AS "column", c25 AS violations FROM k)
SELECT "column", violations AS missing FROM f WHERE violations > 0
