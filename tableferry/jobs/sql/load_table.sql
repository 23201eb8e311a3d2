WITH cleaned AS (
    SELECT * EXCLUDE (currency, pay_method, paid_at, hold_time, memo, details),
        replace(COLUMNS('^(currency|pay_method|paid_at|hold_time|memo|details)$'), chr(0), '')
    FROM payments
)
SELECT payment_id, merchant_id, try_cast(agreement_no AS SMALLINT) AS agreement_no, referrer_id,
    try_cast(amount AS DECIMAL(10, 2)) AS amount, currency, pay_method, fx_rate,
    try_cast(trace_no AS BIGINT) AS trace_no,
    bin(flags) AS flags, try_cast(paid_at AS TIMESTAMP) AS paid_at, hold_time, token, memo, details,
    coalesce(starts_with(cleaned.paid_at, '0000'), false) AS paid_at_zero
FROM cleaned
WHERE payment_id IS NOT NULL AND merchant_id IS NOT NULL AND abs(amount) < 100000000 AND length(currency) <= 3
    AND coalesce(agreement_no, 0) BETWEEN -32768 AND 32767
    AND length(coalesce(memo, '')) <= 255
    AND coalesce(pay_method, 'card') IN ('card', 'wire', 'cash', 'point')
    AND coalesce(trace_no, 0) BETWEEN -9223372036854775808 AND 9223372036854775807
    AND coalesce(flags, 0) BETWEEN 0 AND 4095
    AND (hold_time IS NULL OR regexp_full_match(hold_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00'))
    AND (
        paid_at IS NULL OR paid_at IN ('0000-00-00', '0000-00-00 00:00:00')
        OR regexp_full_match(paid_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND paid_at >= '0001' AND try_cast(paid_at AS TIMESTAMP) IS NOT NULL
    )
