-- Step-wise average precision per model, version and split.
WITH s AS (
  SELECT DISTINCT score_id, run_id, model_name, model_version, split, y, p
  FROM model_scores WHERE p IS NOT NULL AND NOT (CAST(p AS VARCHAR) IN ('nan', '-nan'))),
g AS (
  SELECT model_name, model_version, split, p, CAST(sum(y) AS DOUBLE) AS pos, CAST(sum(1 - y) AS DOUBLE) AS neg
  FROM s GROUP BY model_name, model_version, split, p),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM g
  WINDOW w AS (PARTITION BY model_name, model_version, split ORDER BY p DESC ROWS UNBOUNDED PRECEDING)),
m AS (
  SELECT model_name, model_version, split,
         sum(neg * (tp - pos / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
         sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0) AS pr_auc,
         sum(pos * (1 - p) * (1 - p) + neg * p * p) / sum(pos + neg) AS brier_score,
         CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives
  FROM c GROUP BY model_name, model_version, split)
SELECT model_name, model_version, split, pr_auc FROM m
