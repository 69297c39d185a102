-- Status of every registration request.
WITH cat AS (
  SELECT model_name, model_version, request_id, requested_at AS registered_at, training_source,
         training_end_index, feature_version, n_features, hyperparameters, baseline_version,
         roc_auc_delta, pr_auc_delta
  FROM registry_requests
  QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY requested_at, request_id) = 1)

SELECT q.request_id, q.model_name, q.model_version,
       CASE WHEN q.request_id = cat.request_id THEN 'published' ELSE 'refused' END AS status,
       cat.registered_at
FROM registry_requests q JOIN cat USING (model_name, model_version)
