-- Distance of each feature in validation and test from train.
WITH r AS (SELECT id, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6, y, loaded_at FROM credit_raw),
o AS (SELECT row_number() OVER (ORDER BY id, loaded_at, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, y) - 1 AS position, * FROM r),
n AS (SELECT count(*)::DOUBLE AS n FROM r),
b AS (SELECT CAST(floor(n * 0.7::DOUBLE) AS BIGINT) AS a,
             CAST(floor(n * 0.7::DOUBLE) AS BIGINT) + CAST(floor(n * 0.15::DOUBLE) AS BIGINT) AS b FROM n),
t AS (
  SELECT position, CASE WHEN position < a THEN 'train' WHEN position < b THEN 'validation'
                        ELSE 'test' END AS split, id, loaded_at, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, y
  FROM o CROSS JOIN b),
l AS (
  SELECT 'LIMIT_BAL' AS "column", 'continuous' AS kind, split, LIMIT_BAL AS v FROM t
  UNION ALL SELECT 'AGE' AS "column", 'continuous' AS kind, split, AGE AS v FROM t
  UNION ALL SELECT 'BILL_AMT1' AS "column", 'continuous' AS kind, split, BILL_AMT1 AS v FROM t
  UNION ALL SELECT 'BILL_AMT2' AS "column", 'continuous' AS kind, split, BILL_AMT2 AS v FROM t
  UNION ALL SELECT 'BILL_AMT3' AS "column", 'continuous' AS kind, split, BILL_AMT3 AS v FROM t
  UNION ALL SELECT 'BILL_AMT4' AS "column", 'continuous' AS kind, split, BILL_AMT4 AS v FROM t
  UNION ALL SELECT 'BILL_AMT5' AS "column", 'continuous' AS kind, split, BILL_AMT5 AS v FROM t
  UNION ALL SELECT 'BILL_AMT6' AS "column", 'continuous' AS kind, split, BILL_AMT6 AS v FROM t
  UNION ALL SELECT 'PAY_AMT1' AS "column", 'continuous' AS kind, split, PAY_AMT1 AS v FROM t
  UNION ALL SELECT 'PAY_AMT2' AS "column", 'continuous' AS kind, split, PAY_AMT2 AS v FROM t
  UNION ALL SELECT 'PAY_AMT3' AS "column", 'continuous' AS kind, split, PAY_AMT3 AS v FROM t
  UNION ALL SELECT 'PAY_AMT4' AS "column", 'continuous' AS kind, split, PAY_AMT4 AS v FROM t
  UNION ALL SELECT 'PAY_AMT5' AS "column", 'continuous' AS kind, split, PAY_AMT5 AS v FROM t
  UNION ALL SELECT 'PAY_AMT6' AS "column", 'continuous' AS kind, split, PAY_AMT6 AS v FROM t
  UNION ALL SELECT 'SEX' AS "column", 'categorical' AS kind, split, SEX AS v FROM t
  UNION ALL SELECT 'EDUCATION' AS "column", 'categorical' AS kind, split, EDUCATION AS v FROM t
  UNION ALL SELECT 'MARRIAGE' AS "column", 'categorical' AS kind, split, MARRIAGE AS v FROM t
  UNION ALL SELECT 'PAY_0' AS "column", 'ordinal' AS kind, split, PAY_0 AS v FROM t
  UNION ALL SELECT 'PAY_2' AS "column", 'ordinal' AS kind, split, PAY_2 AS v FROM t
  UNION ALL SELECT 'PAY_3' AS "column", 'ordinal' AS kind, split, PAY_3 AS v FROM t
  UNION ALL SELECT 'PAY_4' AS "column", 'ordinal' AS kind, split, PAY_4 AS v FROM t
  UNION ALL SELECT 'PAY_5' AS "column", 'ordinal' AS kind, split, PAY_5 AS v FROM t
  UNION ALL SELECT 'PAY_6' AS "column", 'ordinal' AS kind, split, PAY_6 AS v FROM t),
m AS (SELECT "column", kind, split, CASE WHEN NOT (CAST(v AS VARCHAR) IN ('nan', '-nan')) THEN v END AS v FROM l),
h AS (
  SELECT "column", kind, v, count(*) FILTER (split = 'train') AS train,
         unnest([count(*) FILTER (split = 'validation'), count(*) FILTER (split = 'test')]) AS other,
         unnest(['validation', 'test']) AS split
  FROM m GROUP BY "column", kind, v),
w AS (
  SELECT *, sum(train) OVER up AS t_up, sum(other) OVER up AS o_up,
         sum(train) OVER whole AS t_all, sum(other) OVER whole AS o_all
  FROM h WHERE v IS NOT NULL
  WINDOW up AS (PARTITION BY "column", split ORDER BY v ROWS UNBOUNDED PRECEDING),
         whole AS (PARTITION BY "column", split)),
d AS (
  SELECT "column", split, max(abs(t_up / nullif(t_all, 0) - o_up / nullif(o_all, 0))) AS steps,
         sum(abs(train / nullif(t_all, 0) - other / nullif(o_all, 0))) / 2 AS shares
  FROM w GROUP BY "column", split),
totals AS (
  SELECT "column", split, kind, CAST(coalesce(sum(other) FILTER (v IS NOT NULL), 0) AS BIGINT) AS n,
         sum(other) FILTER (v IS NULL) AS other_missing, sum(train) FILTER (v IS NULL) AS train_missing,
         sum(other) AS other_all, sum(train) AS train_all
  FROM h GROUP BY "column", split, kind)
SELECT "column", split, kind, n, CASE WHEN kind = 'categorical' THEN shares ELSE steps END AS distance,
       coalesce(other_missing, 0) / nullif(other_all, 0) - coalesce(train_missing, 0) / nullif(train_all, 0) AS missing_change
FROM totals LEFT JOIN d USING ("column", split)
