-- Every value of the three tables as text without NULs, with the row it belongs to.
WITH numbered AS (
    SELECT 'merchants' AS table_name, row_number() OVER () AS row_no, merchant_id AS owner, NULL::BIGINT AS row_key,
        [COLUMNS(*)::VARCHAR] AS '\0'
    FROM merchants
    UNION ALL BY NAME
    SELECT 'agreements' AS table_name, row_number() OVER () AS row_no, merchant_id AS owner, agreement_no AS row_key,
        [COLUMNS(*)::VARCHAR] AS '\0'
    FROM agreements
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, row_number() OVER () AS row_no, merchant_id AS owner, payment_id AS row_key,
        [COLUMNS(*)::VARCHAR] AS '\0'
    FROM payments
)
SELECT 'paydesk' AS db_name, * EXCLUDE (boxed), replace(boxed[1], chr(0), '') AS value
FROM (UNPIVOT numbered ON COLUMNS(* EXCLUDE (table_name, row_no, owner, row_key)) INTO NAME column_name VALUE boxed)
