-- Registration requests refused because the version was already published.
WITH cat AS (
  SELECT model_name, model_version, request_id, requested_at AS registered_at, training_source,
         training_end_index, feature_version, n_features, hyperparameters, baseline_version,
         roc_auc_delta, pr_auc_delta
  FROM registry_requests
  QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY requested_at, request_id) = 1)

SELECT q.request_id, q.model_name, q.model_version, q.requested_at,
       cat.request_id AS published_request_id, q.training_source IS NOT DISTINCT FROM cat.training_source AND q.training_end_index IS NOT DISTINCT FROM cat.training_end_index AND q.feature_version IS NOT DISTINCT FROM cat.feature_version AND q.n_features IS NOT DISTINCT FROM cat.n_features AND q.hyperparameters IS NOT DISTINCT FROM cat.hyperparameters AND q.baseline_version IS NOT DISTINCT FROM cat.baseline_version AND q.roc_auc_delta IS NOT DISTINCT FROM cat.roc_auc_delta AND q.pr_auc_delta IS NOT DISTINCT FROM cat.pr_auc_delta AS same_content
FROM registry_requests q JOIN cat USING (model_name, model_version)
WHERE q.request_id <> cat.request_id
