SELECT table_name, key_1, key_2, if(incomplete, 'null_key', 'duplicate') AS problem, row_count, versions
FROM (
    SELECT 'agreements' AS table_name, merchant_id AS key_1, agreement_no::BIGINT AS key_2,
        merchant_id IS NULL OR agreement_no IS NULL AS incomplete, count(*) AS row_count, count(DISTINCT a) AS versions
    FROM agreements a GROUP BY merchant_id, agreement_no
    UNION ALL
    SELECT 'payments', payment_id, NULL, payment_id IS NULL, count(*), count(DISTINCT p) FROM payments p
    GROUP BY payment_id
)
WHERE incomplete OR row_count > 1
