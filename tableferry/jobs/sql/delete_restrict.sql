SELECT *, payment_rows + agreement_rows + child_merchants = 0 AS deletable FROM (
    SELECT merchant_id,
        (SELECT count(*) FROM payments p WHERE p.merchant_id = m.merchant_id) AS payment_rows,
        (SELECT count(*) FROM agreements a WHERE a.merchant_id = m.merchant_id) AS agreement_rows,
        (SELECT count(*) FROM merchants c WHERE c.parent_id = m.merchant_id
            AND c.parent_id <> c.merchant_id) AS child_merchants
    FROM merchants m WHERE status = 'closed'
)
