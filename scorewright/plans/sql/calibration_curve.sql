-- Mean probability and positive rate per non-empty tenth of the probability range.
WITH s AS (
  SELECT DISTINCT score_id, model_name, model_version, split, y, p
  FROM model_scores WHERE p IS NOT NULL AND NOT (CAST(p AS VARCHAR) IN ('nan', '-nan')))
SELECT model_name, model_version, split, CAST(CAST(p > 1 * (1.0::DOUBLE / 10) AS INTEGER) + CAST(p > 2 * (1.0::DOUBLE / 10) AS INTEGER) + CAST(p > 3 * (1.0::DOUBLE / 10) AS INTEGER) + CAST(p > 4 * (1.0::DOUBLE / 10) AS INTEGER) + CAST(p > 5 * (1.0::DOUBLE / 10) AS INTEGER) + CAST(p > 6 * (1.0::DOUBLE / 10) AS INTEGER) + CAST(p > 7 * (1.0::DOUBLE / 10) AS INTEGER) + CAST(p > 8 * (1.0::DOUBLE / 10) AS INTEGER) + CAST(p > 9 * (1.0::DOUBLE / 10) AS INTEGER) AS INTEGER) AS bin,
       avg(p) AS mean_predicted_value, avg(CAST(y AS DOUBLE)) AS fraction_of_positives,
       count(*) AS n
FROM s GROUP BY ALL
