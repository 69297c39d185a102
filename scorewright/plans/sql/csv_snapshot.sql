-- Account rows read back from their CSV snapshot.
SELECT * FROM credit_raw
