-- Key, label and the standard contract's features in group order.
WITH r AS (SELECT id, x1 AS LIMIT_BAL, x2 AS SEX, x3 AS EDUCATION, x4 AS MARRIAGE, x5 AS AGE, x6 AS PAY_0, x7 AS PAY_2, x8 AS PAY_3, x9 AS PAY_4, x10 AS PAY_5, x11 AS PAY_6, x12 AS BILL_AMT1, x13 AS BILL_AMT2, x14 AS BILL_AMT3, x15 AS BILL_AMT4, x16 AS BILL_AMT5, x17 AS BILL_AMT6, x18 AS PAY_AMT1, x19 AS PAY_AMT2, x20 AS PAY_AMT3, x21 AS PAY_AMT4, x22 AS PAY_AMT5, x23 AS PAY_AMT6, y, loaded_at FROM credit_raw) SELECT id, y, LIMIT_BAL, AGE, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, SEX, EDUCATION, MARRIAGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6 FROM r
