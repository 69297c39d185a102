-- Every account row and standard rule it breaks.
WITH r AS (SELECT id, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6, y, loaded_at FROM credit_raw)
SELECT id, loaded_at, 'missing' AS rule, 'id' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (id IS NULL OR (CAST(id AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'LIMIT_BAL' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (LIMIT_BAL IS NULL OR (CAST(LIMIT_BAL AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'SEX' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (SEX IS NULL OR (CAST(SEX AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'EDUCATION' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (EDUCATION IS NULL OR (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'MARRIAGE' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (MARRIAGE IS NULL OR (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'AGE' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (AGE IS NULL OR (CAST(AGE AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_0' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_0 IS NULL OR (CAST(PAY_0 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_2' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_2 IS NULL OR (CAST(PAY_2 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_3' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_3 IS NULL OR (CAST(PAY_3 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_4' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_4 IS NULL OR (CAST(PAY_4 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_5' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_5 IS NULL OR (CAST(PAY_5 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_6' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_6 IS NULL OR (CAST(PAY_6 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'BILL_AMT1' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (BILL_AMT1 IS NULL OR (CAST(BILL_AMT1 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'BILL_AMT2' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (BILL_AMT2 IS NULL OR (CAST(BILL_AMT2 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'BILL_AMT3' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (BILL_AMT3 IS NULL OR (CAST(BILL_AMT3 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'BILL_AMT4' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (BILL_AMT4 IS NULL OR (CAST(BILL_AMT4 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'BILL_AMT5' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (BILL_AMT5 IS NULL OR (CAST(BILL_AMT5 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'BILL_AMT6' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (BILL_AMT6 IS NULL OR (CAST(BILL_AMT6 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_AMT1' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_AMT1 IS NULL OR (CAST(PAY_AMT1 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_AMT2' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_AMT2 IS NULL OR (CAST(PAY_AMT2 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_AMT3' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_AMT3 IS NULL OR (CAST(PAY_AMT3 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_AMT4' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_AMT4 IS NULL OR (CAST(PAY_AMT4 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_AMT5' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_AMT5 IS NULL OR (CAST(PAY_AMT5 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'PAY_AMT6' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE (PAY_AMT6 IS NULL OR (CAST(PAY_AMT6 AS VARCHAR) IN ('nan', '-nan')))
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'y' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE y IS NULL
UNION ALL SELECT id, loaded_at, 'missing' AS rule, 'loaded_at' AS "column", CAST(NULL AS DOUBLE) AS value FROM r WHERE loaded_at IS NULL
UNION ALL SELECT id, loaded_at, 'below' AS rule, 'LIMIT_BAL' AS "column", LIMIT_BAL AS value FROM r WHERE NOT (CAST(LIMIT_BAL AS VARCHAR) IN ('nan', '-nan')) AND LIMIT_BAL < 0
UNION ALL SELECT id, loaded_at, 'below' AS rule, 'AGE' AS "column", AGE AS value FROM r WHERE NOT (CAST(AGE AS VARCHAR) IN ('nan', '-nan')) AND AGE < 18
UNION ALL SELECT id, loaded_at, 'above' AS rule, 'AGE' AS "column", AGE AS value FROM r WHERE NOT (CAST(AGE AS VARCHAR) IN ('nan', '-nan')) AND AGE > 150
UNION ALL SELECT id, loaded_at, 'codes' AS rule, 'SEX' AS "column", CASE WHEN (CAST(SEX AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE SEX END AS value FROM r WHERE ((SEX IS NULL OR (CAST(SEX AS VARCHAR) IN ('nan', '-nan'))) OR SEX NOT IN (1, 2))
UNION ALL SELECT id, loaded_at, 'codes' AS rule, 'EDUCATION' AS "column", CASE WHEN (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE EDUCATION END AS value FROM r WHERE ((EDUCATION IS NULL OR (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan'))) OR EDUCATION NOT IN (0, 1, 2, 3, 4, 5, 6))
UNION ALL SELECT id, loaded_at, 'codes' AS rule, 'MARRIAGE' AS "column", CASE WHEN (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE MARRIAGE END AS value FROM r WHERE ((MARRIAGE IS NULL OR (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan'))) OR MARRIAGE NOT IN (0, 1, 2, 3))
UNION ALL SELECT id, loaded_at, 'ordinal' AS rule, 'PAY_0' AS "column", PAY_0 AS value FROM r WHERE NOT (CAST(PAY_0 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_0 < -2 OR PAY_0 > 9)
UNION ALL SELECT id, loaded_at, 'ordinal' AS rule, 'PAY_2' AS "column", PAY_2 AS value FROM r WHERE NOT (CAST(PAY_2 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_2 < -2 OR PAY_2 > 9)
UNION ALL SELECT id, loaded_at, 'ordinal' AS rule, 'PAY_3' AS "column", PAY_3 AS value FROM r WHERE NOT (CAST(PAY_3 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_3 < -2 OR PAY_3 > 9)
UNION ALL SELECT id, loaded_at, 'ordinal' AS rule, 'PAY_4' AS "column", PAY_4 AS value FROM r WHERE NOT (CAST(PAY_4 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_4 < -2 OR PAY_4 > 9)
UNION ALL SELECT id, loaded_at, 'ordinal' AS rule, 'PAY_5' AS "column", PAY_5 AS value FROM r WHERE NOT (CAST(PAY_5 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_5 < -2 OR PAY_5 > 9)
UNION ALL SELECT id, loaded_at, 'ordinal' AS rule, 'PAY_6' AS "column", PAY_6 AS value FROM r WHERE NOT (CAST(PAY_6 AS VARCHAR) IN ('nan', '-nan')) AND (PAY_6 < -2 OR PAY_6 > 9)
