-- The label of every account row as an integer.
SELECT id, loaded_at, CAST(trim(y) AS INTEGER) AS label FROM credit_raw
