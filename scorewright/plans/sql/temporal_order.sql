-- Account rows by id then load time with a gap-free position.
SELECT row_number() OVER (ORDER BY id, loaded_at) - 1 AS position, id, loaded_at FROM credit_raw
