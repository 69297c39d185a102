-- Weight of evidence per bin of each feature over labelled train rows, and information values.
WITH o AS (SELECT row_number() OVER (ORDER BY id, loaded_at, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, y) - 1 AS position, * FROM credit_raw),
t AS (SELECT CAST(y AS INTEGER) AS y, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6
      FROM o WHERE y IS NOT NULL
        AND position < (SELECT CAST(floor(count(*)::DOUBLE * 0.7::DOUBLE) AS BIGINT) FROM credit_raw)),
l AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR "column" IN (LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6))),
c AS (
  SELECT "column", y, CASE WHEN NOT (CAST(v AS VARCHAR) IN ('nan', '-nan')) THEN v END AS v,
         regexp_matches("column", '^(LIMIT_BAL|AGE|BILL_AMT.|PAY_AMT.)$') AS cut FROM l),
k AS (
  SELECT *, rank() OVER w - 1 AS smaller, dense_rank() OVER w - 1 AS place,
         count(v) OVER (PARTITION BY "column") AS m
  FROM c WINDOW w AS (PARTITION BY "column" ORDER BY v NULLS LAST)),
b AS (
  SELECT "column", CAST(CASE WHEN v IS NULL THEN -1 WHEN cut THEN 10 * smaller // m ELSE place END AS INTEGER) AS bin,
         min(v) AS low, max(v) AS high, count(*) AS "rows", CAST(sum(y) AS BIGINT) AS positives
  FROM k GROUP BY ALL),
s AS (
  SELECT *, positives / nullif(sum(positives) OVER f, 0) AS a,
         ("rows" - positives) / nullif(sum("rows" - positives) OVER f, 0) AS b
  FROM b WINDOW f AS (PARTITION BY "column")),
g AS (SELECT * REPLACE (CASE WHEN a = 0 THEN 0.0001 ELSE a END AS a, CASE WHEN b = 0 THEN 0.0001 ELSE b END AS b) FROM s)
SELECT "column", bin, low, high, "rows", positives, ln(a / b) AS weight,
       sum((a - b) * ln(a / b)) OVER (PARTITION BY "column") AS information_value
FROM g
