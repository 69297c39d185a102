-- Metrics of every model for accounts of one sex, education or marital status.
WITH a AS (
  SELECT id, x2, x3, x4 FROM credit_raw
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, x1 DESC NULLS FIRST, x2 DESC NULLS FIRST, x3 DESC NULLS FIRST, x4 DESC NULLS FIRST, x5 DESC NULLS FIRST, x6 DESC NULLS FIRST, x7 DESC NULLS FIRST, x8 DESC NULLS FIRST, x9 DESC NULLS FIRST, x10 DESC NULLS FIRST, x11 DESC NULLS FIRST, x12 DESC NULLS FIRST, x13 DESC NULLS FIRST, x14 DESC NULLS FIRST, x15 DESC NULLS FIRST, x16 DESC NULLS FIRST, x17 DESC NULLS FIRST, x18 DESC NULLS FIRST, x19 DESC NULLS FIRST, x20 DESC NULLS FIRST, x21 DESC NULLS FIRST, x22 DESC NULLS FIRST, x23 DESC NULLS FIRST, y DESC NULLS FIRST) = 1),
s AS (
  SELECT DISTINCT score_id, id, model_name, model_version, split, y, p
  FROM model_scores WHERE p IS NOT NULL AND NOT (CAST(p AS VARCHAR) IN ('nan', '-nan'))),
j AS (SELECT s.*, x2, x3, x4 FROM s LEFT JOIN a ON s.id = a.id),
l AS (
  SELECT model_name, model_version, split, p, y, 'SEX' AS "column", x2 AS v FROM j
  UNION ALL SELECT model_name, model_version, split, p, y, 'EDUCATION', x3 FROM j
  UNION ALL SELECT model_name, model_version, split, p, y, 'MARRIAGE', x4 FROM j),
g AS (
  SELECT model_name, model_version, split, "column",
         CASE WHEN NOT (CAST(v AS VARCHAR) IN ('nan', '-nan')) THEN v END AS value, p,
         CAST(sum(y) AS DOUBLE) AS pos, CAST(sum(1 - y) AS DOUBLE) AS neg
  FROM l GROUP BY ALL),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM g
  WINDOW w AS (PARTITION BY model_name, model_version, split, "column", value ORDER BY p DESC ROWS UNBOUNDED PRECEDING))
SELECT model_name, model_version, split, "column", value,
       sum(neg * (tp - pos / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
       sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0) AS pr_auc,
       sum(pos * (1 - p) * (1 - p) + neg * p * p) / sum(pos + neg) AS brier_score,
       CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives
FROM c GROUP BY ALL
