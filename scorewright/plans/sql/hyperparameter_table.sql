-- Hyperparameters of published versions, one row per entry.
WITH cat AS (
  SELECT model_name, model_version, request_id, requested_at AS registered_at, training_source,
         training_end_index, feature_version, n_features, hyperparameters, baseline_version,
         roc_auc_delta, pr_auc_delta
  FROM registry_requests
  QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY requested_at, request_id) = 1)
,
e AS (SELECT model_name, model_version, hyperparameters, unnest(range(len(hyperparameters))) AS i FROM cat)
SELECT model_name, model_version, CAST(i AS INTEGER) AS ordinal,
       hyperparameters[i + 1].name AS name, hyperparameters[i + 1].value AS value
FROM e
