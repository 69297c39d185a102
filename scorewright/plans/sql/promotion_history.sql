-- Promotion rule replayed per record against the baseline record then current.
WITH r AS (SELECT DISTINCT * FROM metric_records)
,
v AS (SELECT * FROM r WHERE split = 'validation'),
m AS (
  SELECT c.record_id, c.model_name, b.record_id AS baseline_record_id,
         CASE WHEN (CAST(c.roc_auc - b.roc_auc AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE c.roc_auc - b.roc_auc END AS auc_gain, CASE WHEN (CAST(c.pr_auc - b.pr_auc AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE c.pr_auc - b.pr_auc END AS pr_gain,
         CASE WHEN (CAST(c.brier_score - b.brier_score AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE c.brier_score - b.brier_score END AS brier_change,
         row_number() OVER (PARTITION BY c.record_id ORDER BY b.written_at DESC, b.record_id DESC) AS rn
  FROM v c JOIN v b ON b.model_name = 'baseline' AND b.written_at <= c.written_at
  WHERE c.model_name <> 'baseline')
SELECT record_id, model_name, baseline_record_id,
       coalesce(auc_gain >= 0.005 AND pr_gain > 0 AND brier_change <= 0.005, false) AS promoted
FROM m WHERE rn = 1
