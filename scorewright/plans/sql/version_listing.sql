-- Published versions ranked per model in text order.
WITH cat AS (
  SELECT model_name, model_version, request_id, requested_at AS registered_at, training_source,
         training_end_index, feature_version, n_features, hyperparameters, baseline_version,
         roc_auc_delta, pr_auc_delta
  FROM registry_requests
  QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY requested_at, request_id) = 1)

SELECT model_name, model_version,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY model_version) AS INTEGER) AS rank
FROM cat
