-- Training lineage of the time split.
SELECT 'credit_raw' AS source, count(*) AS n_rows,
       CAST(floor(count(*)::DOUBLE * 0.7::DOUBLE) AS BIGINT) AS end_index,
       CAST(floor(count(*)::DOUBLE * 0.7::DOUBLE) AS BIGINT)
         + CAST(floor(count(*)::DOUBLE * 0.15::DOUBLE) AS BIGINT) AS validation_end
FROM credit_raw
