-- Each invalid category code with its row count.
WITH r AS (SELECT id, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6, y, loaded_at FROM credit_raw)
SELECT 'SEX' AS "column", CASE WHEN (CAST(SEX AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE SEX END AS code, count(*) AS "rows"
FROM r WHERE (SEX IS NULL OR (CAST(SEX AS VARCHAR) IN ('nan', '-nan'))) OR SEX NOT IN (1, 2) GROUP BY 2
UNION ALL SELECT 'EDUCATION' AS "column", CASE WHEN (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE EDUCATION END AS code, count(*) AS "rows"
FROM r WHERE (EDUCATION IS NULL OR (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan'))) OR EDUCATION NOT IN (0, 1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL SELECT 'MARRIAGE' AS "column", CASE WHEN (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE MARRIAGE END AS code, count(*) AS "rows"
FROM r WHERE (MARRIAGE IS NULL OR (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan'))) OR MARRIAGE NOT IN (0, 1, 2, 3) GROUP BY 2
