-- Latest written metric record per model and split.
WITH r AS (SELECT DISTINCT * FROM metric_records)

SELECT model_name, split, record_id, model_version, roc_auc, pr_auc, brier_score, written_at, path
FROM r QUALIFY row_number() OVER (PARTITION BY model_name, split ORDER BY written_at DESC, record_id DESC) = 1
