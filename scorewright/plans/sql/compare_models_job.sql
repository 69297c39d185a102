-- Promotion of each model's current validation record against the baseline's.
WITH r AS (SELECT DISTINCT * FROM metric_records)
,
cur AS (
  SELECT * FROM r WHERE split = 'validation'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY written_at DESC, record_id DESC) = 1),
b AS (SELECT * FROM cur WHERE model_name = 'baseline'),
d AS (
  SELECT c.model_name, c.record_id,
         CASE WHEN (CAST(c.roc_auc - b.roc_auc AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE c.roc_auc - b.roc_auc END AS auc_gain, CASE WHEN (CAST(c.pr_auc - b.pr_auc AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE c.pr_auc - b.pr_auc END AS pr_gain,
         CASE WHEN (CAST(c.brier_score - b.brier_score AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE c.brier_score - b.brier_score END AS brier_change
  FROM cur c CROSS JOIN b WHERE c.model_name <> 'baseline')
SELECT model_name, record_id, auc_gain, pr_gain, brier_change,
       coalesce(auc_gain >= 0.005 AND pr_gain > 0 AND brier_change <= 0.005, false) AS promoted
FROM d
