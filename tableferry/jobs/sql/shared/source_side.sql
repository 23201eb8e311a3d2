-- The accepted payments under the column names of target_payments.
SELECT * REPLACE (deal_no::INT AS deal_no, gross::DECIMAL(12, 2) AS gross)
FROM (SELECT * EXCLUDE (paid_at_zero) FROM {{load_table}}) AS loaded(
    id, seller_id, deal_no, referred_by, gross, currency_code, paid_by, exchange_rate, trace_ref, flag_bits,
    paid_time, held_for, token, details, meta
)
