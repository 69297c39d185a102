-- Required raw columns missing from the account table (none).
SELECT CAST(NULL AS INTEGER) AS seq, CAST(NULL AS VARCHAR) AS role, CAST(NULL AS VARCHAR) AS "column"
WHERE false
