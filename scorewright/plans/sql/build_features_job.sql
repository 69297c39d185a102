-- Encoded features of every split, fitted on train rows.
WITH r AS (SELECT id, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6, y, loaded_at FROM credit_raw),
o AS (SELECT row_number() OVER (ORDER BY id, loaded_at, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, y) - 1 AS position, * FROM r),
n AS (SELECT count(*)::DOUBLE AS n FROM r),
b AS (SELECT CAST(floor(n * 0.7::DOUBLE) AS BIGINT) AS a,
             CAST(floor(n * 0.7::DOUBLE) AS BIGINT) + CAST(floor(n * 0.15::DOUBLE) AS BIGINT) AS b FROM n),
t AS (
  SELECT position, CASE WHEN position < a THEN 'train' WHEN position < b THEN 'validation'
                        ELSE 'test' END AS split, id, loaded_at, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, y
  FROM o CROSS JOIN b)
, st AS (
SELECT 'LIMIT_BAL' AS "column", avg(CASE WHEN (CAST(LIMIT_BAL AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE LIMIT_BAL END) AS mean, stddev_pop(CASE WHEN (CAST(LIMIT_BAL AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE LIMIT_BAL END) AS sd, count(CASE WHEN (CAST(LIMIT_BAL AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE LIMIT_BAL END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'AGE' AS "column", avg(CASE WHEN (CAST(AGE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE AGE END) AS mean, stddev_pop(CASE WHEN (CAST(AGE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE AGE END) AS sd, count(CASE WHEN (CAST(AGE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE AGE END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'BILL_AMT1' AS "column", avg(CASE WHEN (CAST(BILL_AMT1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT1 END) AS mean, stddev_pop(CASE WHEN (CAST(BILL_AMT1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT1 END) AS sd, count(CASE WHEN (CAST(BILL_AMT1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT1 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'BILL_AMT2' AS "column", avg(CASE WHEN (CAST(BILL_AMT2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT2 END) AS mean, stddev_pop(CASE WHEN (CAST(BILL_AMT2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT2 END) AS sd, count(CASE WHEN (CAST(BILL_AMT2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT2 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'BILL_AMT3' AS "column", avg(CASE WHEN (CAST(BILL_AMT3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT3 END) AS mean, stddev_pop(CASE WHEN (CAST(BILL_AMT3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT3 END) AS sd, count(CASE WHEN (CAST(BILL_AMT3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT3 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'BILL_AMT4' AS "column", avg(CASE WHEN (CAST(BILL_AMT4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT4 END) AS mean, stddev_pop(CASE WHEN (CAST(BILL_AMT4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT4 END) AS sd, count(CASE WHEN (CAST(BILL_AMT4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT4 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'BILL_AMT5' AS "column", avg(CASE WHEN (CAST(BILL_AMT5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT5 END) AS mean, stddev_pop(CASE WHEN (CAST(BILL_AMT5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT5 END) AS sd, count(CASE WHEN (CAST(BILL_AMT5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT5 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'BILL_AMT6' AS "column", avg(CASE WHEN (CAST(BILL_AMT6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT6 END) AS mean, stddev_pop(CASE WHEN (CAST(BILL_AMT6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT6 END) AS sd, count(CASE WHEN (CAST(BILL_AMT6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT6 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'PAY_AMT1' AS "column", avg(CASE WHEN (CAST(PAY_AMT1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT1 END) AS mean, stddev_pop(CASE WHEN (CAST(PAY_AMT1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT1 END) AS sd, count(CASE WHEN (CAST(PAY_AMT1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT1 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'PAY_AMT2' AS "column", avg(CASE WHEN (CAST(PAY_AMT2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT2 END) AS mean, stddev_pop(CASE WHEN (CAST(PAY_AMT2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT2 END) AS sd, count(CASE WHEN (CAST(PAY_AMT2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT2 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'PAY_AMT3' AS "column", avg(CASE WHEN (CAST(PAY_AMT3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT3 END) AS mean, stddev_pop(CASE WHEN (CAST(PAY_AMT3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT3 END) AS sd, count(CASE WHEN (CAST(PAY_AMT3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT3 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'PAY_AMT4' AS "column", avg(CASE WHEN (CAST(PAY_AMT4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT4 END) AS mean, stddev_pop(CASE WHEN (CAST(PAY_AMT4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT4 END) AS sd, count(CASE WHEN (CAST(PAY_AMT4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT4 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'PAY_AMT5' AS "column", avg(CASE WHEN (CAST(PAY_AMT5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT5 END) AS mean, stddev_pop(CASE WHEN (CAST(PAY_AMT5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT5 END) AS sd, count(CASE WHEN (CAST(PAY_AMT5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT5 END) AS n FROM t WHERE split = 'train'
UNION ALL SELECT 'PAY_AMT6' AS "column", avg(CASE WHEN (CAST(PAY_AMT6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT6 END) AS mean, stddev_pop(CASE WHEN (CAST(PAY_AMT6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT6 END) AS sd, count(CASE WHEN (CAST(PAY_AMT6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT6 END) AS n FROM t WHERE split = 'train')
, v AS (
SELECT DISTINCT 'SEX' AS "column", CASE WHEN (CAST(SEX AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE SEX END AS value FROM t WHERE split = 'train'
UNION ALL SELECT DISTINCT 'EDUCATION' AS "column", CASE WHEN (CAST(EDUCATION AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE EDUCATION END AS value FROM t WHERE split = 'train'
UNION ALL SELECT DISTINCT 'MARRIAGE' AS "column", CASE WHEN (CAST(MARRIAGE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE MARRIAGE END AS value FROM t WHERE split = 'train'),
c AS (
  SELECT "column", value,
         row_number() OVER (PARTITION BY "column" ORDER BY value NULLS LAST) - 1 AS rank,
         CASE "column" WHEN 'SEX' THEN 0 WHEN 'EDUCATION' THEN 1 ELSE 2 END AS col_order
  FROM v),
c2 AS (
  SELECT "column", value, 14 + (SELECT count(*) FROM c x WHERE x.col_order < c.col_order) + rank
           AS feature_index,
         "column" || '_' || coalesce(CAST(value AS VARCHAR), 'nan') AS feature
  FROM c),
ncat AS (SELECT count(*) AS k FROM c),
cont AS (
SELECT position, split, 0 AS feature_index, 'LIMIT_BAL' AS feature, (CASE WHEN (CAST(LIMIT_BAL AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE LIMIT_BAL END - (SELECT mean FROM st WHERE "column" = 'LIMIT_BAL')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'LIMIT_BAL') AS value FROM t
UNION ALL SELECT position, split, 1 AS feature_index, 'AGE' AS feature, (CASE WHEN (CAST(AGE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE AGE END - (SELECT mean FROM st WHERE "column" = 'AGE')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'AGE') AS value FROM t
UNION ALL SELECT position, split, 2 AS feature_index, 'BILL_AMT1' AS feature, (CASE WHEN (CAST(BILL_AMT1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT1 END - (SELECT mean FROM st WHERE "column" = 'BILL_AMT1')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'BILL_AMT1') AS value FROM t
UNION ALL SELECT position, split, 3 AS feature_index, 'BILL_AMT2' AS feature, (CASE WHEN (CAST(BILL_AMT2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT2 END - (SELECT mean FROM st WHERE "column" = 'BILL_AMT2')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'BILL_AMT2') AS value FROM t
UNION ALL SELECT position, split, 4 AS feature_index, 'BILL_AMT3' AS feature, (CASE WHEN (CAST(BILL_AMT3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT3 END - (SELECT mean FROM st WHERE "column" = 'BILL_AMT3')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'BILL_AMT3') AS value FROM t
UNION ALL SELECT position, split, 5 AS feature_index, 'BILL_AMT4' AS feature, (CASE WHEN (CAST(BILL_AMT4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT4 END - (SELECT mean FROM st WHERE "column" = 'BILL_AMT4')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'BILL_AMT4') AS value FROM t
UNION ALL SELECT position, split, 6 AS feature_index, 'BILL_AMT5' AS feature, (CASE WHEN (CAST(BILL_AMT5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT5 END - (SELECT mean FROM st WHERE "column" = 'BILL_AMT5')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'BILL_AMT5') AS value FROM t
UNION ALL SELECT position, split, 7 AS feature_index, 'BILL_AMT6' AS feature, (CASE WHEN (CAST(BILL_AMT6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE BILL_AMT6 END - (SELECT mean FROM st WHERE "column" = 'BILL_AMT6')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'BILL_AMT6') AS value FROM t
UNION ALL SELECT position, split, 8 AS feature_index, 'PAY_AMT1' AS feature, (CASE WHEN (CAST(PAY_AMT1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT1 END - (SELECT mean FROM st WHERE "column" = 'PAY_AMT1')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'PAY_AMT1') AS value FROM t
UNION ALL SELECT position, split, 9 AS feature_index, 'PAY_AMT2' AS feature, (CASE WHEN (CAST(PAY_AMT2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT2 END - (SELECT mean FROM st WHERE "column" = 'PAY_AMT2')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'PAY_AMT2') AS value FROM t
UNION ALL SELECT position, split, 10 AS feature_index, 'PAY_AMT3' AS feature, (CASE WHEN (CAST(PAY_AMT3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT3 END - (SELECT mean FROM st WHERE "column" = 'PAY_AMT3')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'PAY_AMT3') AS value FROM t
UNION ALL SELECT position, split, 11 AS feature_index, 'PAY_AMT4' AS feature, (CASE WHEN (CAST(PAY_AMT4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT4 END - (SELECT mean FROM st WHERE "column" = 'PAY_AMT4')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'PAY_AMT4') AS value FROM t
UNION ALL SELECT position, split, 12 AS feature_index, 'PAY_AMT5' AS feature, (CASE WHEN (CAST(PAY_AMT5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT5 END - (SELECT mean FROM st WHERE "column" = 'PAY_AMT5')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'PAY_AMT5') AS value FROM t
UNION ALL SELECT position, split, 13 AS feature_index, 'PAY_AMT6' AS feature, (CASE WHEN (CAST(PAY_AMT6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PAY_AMT6 END - (SELECT mean FROM st WHERE "column" = 'PAY_AMT6')) / (SELECT CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END FROM st WHERE "column" = 'PAY_AMT6') AS value FROM t),
hot AS (
SELECT t.position, t.split, c2.feature_index, c2.feature,
       CASE WHEN c2.value IS NULL THEN CASE WHEN (t.SEX IS NULL OR (CAST(t.SEX AS VARCHAR) IN ('nan', '-nan'))) THEN 1.0 ELSE 0.0 END
            WHEN CASE WHEN (CAST(t.SEX AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.SEX END = c2.value THEN 1.0 ELSE 0.0 END AS value
FROM t JOIN c2 ON c2."column" = 'SEX'
UNION ALL SELECT t.position, t.split, c2.feature_index, c2.feature,
       CASE WHEN c2.value IS NULL THEN CASE WHEN (t.EDUCATION IS NULL OR (CAST(t.EDUCATION AS VARCHAR) IN ('nan', '-nan'))) THEN 1.0 ELSE 0.0 END
            WHEN CASE WHEN (CAST(t.EDUCATION AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.EDUCATION END = c2.value THEN 1.0 ELSE 0.0 END AS value
FROM t JOIN c2 ON c2."column" = 'EDUCATION'
UNION ALL SELECT t.position, t.split, c2.feature_index, c2.feature,
       CASE WHEN c2.value IS NULL THEN CASE WHEN (t.MARRIAGE IS NULL OR (CAST(t.MARRIAGE AS VARCHAR) IN ('nan', '-nan'))) THEN 1.0 ELSE 0.0 END
            WHEN CASE WHEN (CAST(t.MARRIAGE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.MARRIAGE END = c2.value THEN 1.0 ELSE 0.0 END AS value
FROM t JOIN c2 ON c2."column" = 'MARRIAGE'),
ordn AS (
SELECT position, split, 14 + k + 0 AS feature_index, 'PAY_0' AS feature, CAST(CASE WHEN PAY_0 IN (-2, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN PAY_0 + 2 ELSE -1 END AS DOUBLE) AS value FROM t CROSS JOIN ncat
UNION ALL SELECT position, split, 14 + k + 1 AS feature_index, 'PAY_2' AS feature, CAST(CASE WHEN PAY_2 IN (-2, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN PAY_2 + 2 ELSE -1 END AS DOUBLE) AS value FROM t CROSS JOIN ncat
UNION ALL SELECT position, split, 14 + k + 2 AS feature_index, 'PAY_3' AS feature, CAST(CASE WHEN PAY_3 IN (-2, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN PAY_3 + 2 ELSE -1 END AS DOUBLE) AS value FROM t CROSS JOIN ncat
UNION ALL SELECT position, split, 14 + k + 3 AS feature_index, 'PAY_4' AS feature, CAST(CASE WHEN PAY_4 IN (-2, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN PAY_4 + 2 ELSE -1 END AS DOUBLE) AS value FROM t CROSS JOIN ncat
UNION ALL SELECT position, split, 14 + k + 4 AS feature_index, 'PAY_5' AS feature, CAST(CASE WHEN PAY_5 IN (-2, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN PAY_5 + 2 ELSE -1 END AS DOUBLE) AS value FROM t CROSS JOIN ncat
UNION ALL SELECT position, split, 14 + k + 5 AS feature_index, 'PAY_6' AS feature, CAST(CASE WHEN PAY_6 IN (-2, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN PAY_6 + 2 ELSE -1 END AS DOUBLE) AS value FROM t CROSS JOIN ncat),
enc AS (SELECT * FROM cont UNION ALL SELECT * FROM hot UNION ALL SELECT * FROM ordn)

SELECT position, split, CAST(feature_index AS INTEGER) AS feature_index, feature, value FROM enc
