-- Version hash and feature count of every contract.
WITH d AS (SELECT DISTINCT contract_name, group_name, position, column_name FROM feature_contracts),
c AS (SELECT DISTINCT contract_name FROM d)
SELECT contract_name,
       substr(sha256('{"categorical": ' || coalesce((SELECT '[' || string_agg('"' || column_name || '"', ', ' ORDER BY position) || ']'
           FROM d WHERE d.contract_name = c.contract_name AND group_name = 'categorical'), '[]') || ', "continuous": ' || coalesce((SELECT '[' || string_agg('"' || column_name || '"', ', ' ORDER BY position) || ']'
           FROM d WHERE d.contract_name = c.contract_name AND group_name = 'continuous'), '[]')
                     || ', "ordinal": ' || coalesce((SELECT '[' || string_agg('"' || column_name || '"', ', ' ORDER BY position) || ']'
           FROM d WHERE d.contract_name = c.contract_name AND group_name = 'ordinal'), '[]') || '}'), 1, 12) AS version,
       CAST((SELECT count(*) FROM d WHERE d.contract_name = c.contract_name
             AND group_name IN ('continuous', 'categorical', 'ordinal')) AS INTEGER) AS n_columns
FROM c
