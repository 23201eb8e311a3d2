SELECT
    coalesce(payment_id, coalesce(max(payment_id) OVER (), 0) + row_number() OVER (
        PARTITION BY payment_id ORDER BY paid_at NULLS LAST, merchant_id NULLS LAST, amount NULLS LAST
    )) AS payment_id,
    payments.payment_id IS NULL AS assigned, paid_at, merchant_id, amount
FROM payments
