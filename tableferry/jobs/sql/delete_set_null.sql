SELECT payment_id, p.merchant_id, if(m.merchant_id IS NULL, referrer_id, NULL) AS referrer_id,
    m.merchant_id IS NOT NULL AS cleared
FROM payments p LEFT JOIN merchants m ON m.merchant_id = p.referrer_id AND m.status = 'closed'
