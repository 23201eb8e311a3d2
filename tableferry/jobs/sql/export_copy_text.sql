-- Rates of 1e32 and more have no decimal type here, so their digits are padded from the exponent form.
WITH rates AS (
    SELECT *, CASE
        WHEN isnan(fx_rate) THEN 'NaN'
        WHEN isinf(fx_rate) THEN if(fx_rate < 0, '-Infinity', 'Infinity')
        WHEN abs(fx_rate) < 1e-7 THEN '0.000000'
        WHEN abs(fx_rate) < 1e16 THEN fx_rate::VARCHAR::DECIMAL(38, 6)::VARCHAR
        ELSE if(fx_rate < 0, '-', '') || rpad(
            replace(split_part(abs(fx_rate)::VARCHAR, 'e', 1), '.', ''),
            split_part(fx_rate::VARCHAR, 'e', 2)::INT + 1, '0'
        ) || '.000000'
    END AS rate_text
    FROM payments
), texts AS (
    SELECT 'merchants' AS table_name, 8 AS date_place, [
        merchant_id::VARCHAR, parent_id::VARCHAR, trade_name, email, status, channels, founded::VARCHAR, created_at,
        '\x' || hex(site), about
    ] AS fields
    FROM merchants
    UNION ALL
    SELECT 'agreements', 6, [
        merchant_id::VARCHAR, agreement_no::VARCHAR, title, fee::VARCHAR, rate, starts_on, terms, '\x' || hex(seal)
    ]
    FROM agreements
    UNION ALL
    SELECT 'payments', 11, [
        payment_id::VARCHAR, merchant_id::VARCHAR, agreement_no::VARCHAR, referrer_id::VARCHAR, amount::VARCHAR,
        currency,
        pay_method, rate_text, trace_no::VARCHAR, bin(flags), paid_at, hold_time, '\x' || hex(token), memo, details
    ]
    FROM rates
)
SELECT table_name, array_to_string([
    CASE
        WHEN field IS NULL THEN '\N'
        WHEN place = date_place AND field IN ('0000-00-00', '0000-00-00 00:00:00') THEN '-INFINITY'
        ELSE replace(replace(replace(replace(replace(replace(replace(replace(field, chr(0), ''), '\', '\\'),
            chr(8), '\b'), chr(12), '\f'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), chr(11), '\v')
    END
    FOR field, place IN fields
], chr(9)) AS line
FROM texts
