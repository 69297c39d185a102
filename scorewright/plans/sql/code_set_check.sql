-- Invalid category codes per column.
WITH r AS (SELECT id, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6, y, loaded_at FROM credit_raw),
f AS (
SELECT 'SEX' AS "column",
       count(*) FILTER (WHERE (SEX IS NULL OR (CAST(SEX AS VARCHAR) IN ('nan', '-nan'))) OR SEX NOT IN (1, 2)) AS violations,
       list_sort(list(DISTINCT SEX) FILTER (WHERE SEX IS NOT NULL AND NOT (CAST(SEX AS VARCHAR) IN ('nan', '-nan')) AND SEX NOT IN (1, 2))) AS codes,
       coalesce(bool_or((SEX IS NULL OR (CAST(SEX AS VARCHAR) IN ('nan', '-nan')))), false) AS has_missing
FROM r
UNION ALL SELECT 'EDUCATION' AS "column",
       count(*) FILTER (WHERE (EDUCATION IS NULL OR (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan'))) OR EDUCATION NOT IN (0, 1, 2, 3, 4, 5, 6)) AS violations,
       list_sort(list(DISTINCT EDUCATION) FILTER (WHERE EDUCATION IS NOT NULL AND NOT (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan')) AND EDUCATION NOT IN (0, 1, 2, 3, 4, 5, 6))) AS codes,
       coalesce(bool_or((EDUCATION IS NULL OR (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan')))), false) AS has_missing
FROM r
UNION ALL SELECT 'MARRIAGE' AS "column",
       count(*) FILTER (WHERE (MARRIAGE IS NULL OR (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan'))) OR MARRIAGE NOT IN (0, 1, 2, 3)) AS violations,
       list_sort(list(DISTINCT MARRIAGE) FILTER (WHERE MARRIAGE IS NOT NULL AND NOT (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan')) AND MARRIAGE NOT IN (0, 1, 2, 3))) AS codes,
       coalesce(bool_or((MARRIAGE IS NULL OR (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan')))), false) AS has_missing
FROM r)
SELECT "column", violations, codes, has_missing FROM f WHERE violations > 0
