WITH RECURSIVE gone AS (
    SELECT merchant_id, 0 AS depth FROM merchants WHERE status = 'closed'
    UNION ALL
    SELECT m.merchant_id, depth + 1 FROM gone JOIN merchants m ON m.parent_id = gone.merchant_id
    WHERE m.status IS DISTINCT FROM 'closed'
)
SELECT 'merchants' AS table_name, merchant_id, NULL::BIGINT AS row_key, depth FROM gone
UNION ALL SELECT 'agreements', merchant_id, agreement_no, depth + 1 FROM agreements JOIN gone USING (merchant_id)
UNION ALL SELECT 'payments', merchant_id, payment_id, depth + 2
FROM (FROM payments SEMI JOIN agreements USING (merchant_id, agreement_no)) JOIN gone USING (merchant_id)
