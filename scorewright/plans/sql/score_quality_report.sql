-- Missing, NaN, out-of-range and repeated scored rows per model and version.
SELECT model_name, model_version,
       count(*) AS "rows",
       count(*) - count(DISTINCT score_id) AS copies,
       count(*) FILTER (WHERE p IS NULL) AS null_p,
       count(*) FILTER (WHERE (CAST(p AS VARCHAR) IN ('nan', '-nan'))) AS nan_p,
       count(*) FILTER (WHERE NOT (CAST(p AS VARCHAR) IN ('nan', '-nan')) AND (p < 0 OR p > 1)) AS out_of_range,
       count(DISTINCT p) FILTER (WHERE NOT (CAST(p AS VARCHAR) IN ('nan', '-nan'))) AS distinct_scores
FROM model_scores GROUP BY model_name, model_version
