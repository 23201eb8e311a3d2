SELECT reference_name, merchant_id AS key_1, NULL::BIGINT AS key_2, count(*) AS orphan_rows
FROM (
    SELECT 'merchant_parent' AS reference_name, parent_id AS merchant_id FROM merchants
    UNION ALL SELECT 'agreement_merchant', merchant_id FROM agreements
    UNION ALL SELECT 'payment_merchant', merchant_id FROM payments
    UNION ALL SELECT 'payment_referrer', referrer_id FROM payments
) ANTI JOIN merchants USING (merchant_id)
WHERE merchant_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'payment_agreement', merchant_id, agreement_no, count(*)
FROM payments ANTI JOIN agreements USING (merchant_id, agreement_no)
WHERE merchant_id IS NOT NULL AND agreement_no IS NOT NULL GROUP BY ALL
