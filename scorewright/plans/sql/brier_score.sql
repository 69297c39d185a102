-- Brier score per model, version and split: mean squared difference between the
-- probability and the label over usable rows, each score_id once.
WITH s AS (
  SELECT DISTINCT score_id, run_id, model_name, model_version, split, y, p
  FROM model_scores WHERE p IS NOT NULL AND NOT (CAST(p AS VARCHAR) IN ('nan', '-nan')))
SELECT model_name, model_version, split, avg((p - y) * (p - y)) AS brier_score
FROM s GROUP BY model_name, model_version, split
