-- Current record per model and split kept over a stream of records.
WITH r AS (SELECT DISTINCT * FROM metric_records)

SELECT model_name, split, record_id, written_at
FROM r QUALIFY row_number() OVER (PARTITION BY model_name, split ORDER BY written_at DESC, record_id DESC) = 1
