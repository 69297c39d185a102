-- Contracts with a column in two groups or the label as a feature.
WITH r AS (SELECT DISTINCT contract_name, group_name, column_name FROM feature_contracts),
p AS (
  SELECT contract_name, column_name, count(DISTINCT group_name) AS groups,
         bool_or(group_name IN ('continuous', 'categorical', 'ordinal')) AS is_feature
  FROM r GROUP BY contract_name, column_name)
SELECT contract_name, column_name, 'overlap' AS problem FROM p WHERE groups > 1
UNION ALL
SELECT contract_name, column_name, 'label_feature' AS problem FROM p WHERE is_feature AND column_name = 'y'
