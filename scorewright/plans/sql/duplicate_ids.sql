-- Account ids loaded more than once.
WITH a AS (
  SELECT id, count(*) AS "rows", min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM credit_raw GROUP BY id HAVING count(*) >= 2),
d AS (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM credit_raw) GROUP BY id)
SELECT a.id, a."rows", d.distinct_rows, a.first_loaded, a.last_loaded FROM a JOIN d USING (id)
