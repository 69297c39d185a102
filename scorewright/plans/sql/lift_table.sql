-- Defaults captured by each tenth of a model's scores, highest first.
WITH s AS (
  SELECT DISTINCT score_id, model_name, model_version, split, y, p
  FROM model_scores WHERE p IS NOT NULL AND NOT (CAST(p AS VARCHAR) IN ('nan', '-nan'))),
r AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, model_version, split ORDER BY p DESC, score_id) - 1 AS rank,
         count(*) OVER g AS n, sum(y) OVER g AS all_positives FROM s
  WINDOW g AS (PARTITION BY model_name, model_version, split)),
d AS (
  SELECT model_name, model_version, split, CAST(10 * rank // n + 1 AS INT) AS decile, count(*) AS rows,
         CAST(sum(y) AS BIGINT) AS positives, min(p) AS min_p, max(p) AS max_p,
         any_value(n) AS n, any_value(all_positives) AS all_positives
  FROM r GROUP BY model_name, model_version, split, 10 * rank // n)
SELECT model_name, model_version, split, decile, rows, positives, min_p, max_p,
       (positives / rows) / nullif(all_positives / n, 0) AS lift,
       sum(positives) OVER (PARTITION BY model_name, model_version, split ORDER BY decile)
         / nullif(all_positives, 0) AS captured
FROM d
