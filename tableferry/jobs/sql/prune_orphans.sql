WITH RECURSIVE gone AS (
    SELECT merchant_id, 1 AS round_no FROM merchants WHERE parent_id NOT IN (SELECT merchant_id FROM merchants)
    UNION ALL
    SELECT m.merchant_id, round_no + 1 FROM gone JOIN merchants m ON m.parent_id = gone.merchant_id
), deals AS (
    SELECT merchant_id, agreement_no,
        if(merchant_id NOT IN (SELECT merchant_id FROM merchants), 1, round_no + 1) AS round_no
    FROM agreements LEFT JOIN gone USING (merchant_id)
), paid AS (
    SELECT p.merchant_id, payment_id, least(
        if(p.merchant_id NOT IN (SELECT merchant_id FROM merchants), 1, gone.round_no + 1),
        if(p.merchant_id IS NOT NULL AND p.agreement_no IS NOT NULL AND d.merchant_id IS NULL, 1, d.round_no + 1)
    ) AS round_no
    FROM payments p
    LEFT JOIN gone ON gone.merchant_id = p.merchant_id
    LEFT JOIN (SELECT DISTINCT * FROM deals) d ON d.merchant_id = p.merchant_id AND d.agreement_no = p.agreement_no
)
SELECT 'merchants' AS table_name, merchant_id, NULL::BIGINT AS row_key, round_no FROM gone
UNION ALL SELECT 'agreements', * FROM deals WHERE round_no IS NOT NULL
UNION ALL SELECT 'payments', * FROM paid WHERE round_no IS NOT NULL
