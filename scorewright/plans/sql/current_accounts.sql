-- One current row per account id (latest load; ties to the greatest remaining columns).
SELECT id, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, y, loaded_at FROM credit_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, x1 DESC NULLS LAST, x2 DESC NULLS LAST, x3 DESC NULLS LAST, x4 DESC NULLS LAST, x5 DESC NULLS LAST, x6 DESC NULLS LAST, x7 DESC NULLS LAST, x8 DESC NULLS LAST, x9 DESC NULLS LAST, x10 DESC NULLS LAST, x11 DESC NULLS LAST, x12 DESC NULLS LAST, x13 DESC NULLS LAST, x14 DESC NULLS LAST, x15 DESC NULLS LAST, x16 DESC NULLS LAST, x17 DESC NULLS LAST, x18 DESC NULLS LAST, x19 DESC NULLS LAST, x20 DESC NULLS LAST, x21 DESC NULLS LAST, x22 DESC NULLS LAST, x23 DESC NULLS LAST, y DESC NULLS LAST) = 1
