WITH keyed AS (
    SELECT 'merchants' AS table_name, merchant_id, NULL::BIGINT AS row_key, parent_id AS other_id FROM merchants
    UNION ALL SELECT 'agreements', merchant_id, agreement_no, NULL FROM agreements
    UNION ALL SELECT 'payments', merchant_id, payment_id, referrer_id FROM payments
), ids AS (
    SELECT merchant_id AS old_id,
        (SELECT max(greatest(merchant_id, other_id)) FROM keyed) + row_number() OVER (ORDER BY merchant_id) AS new_id
    FROM merchants
)
SELECT table_name, coalesce(own.new_id, merchant_id) AS merchant_id, row_key,
    coalesce(other.new_id, other_id) AS other_id
FROM keyed LEFT JOIN ids own ON own.old_id = merchant_id LEFT JOIN ids other ON other.old_id = other_id
