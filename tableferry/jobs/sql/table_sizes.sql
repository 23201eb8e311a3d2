WITH sizes AS (
    SELECT 'merchants' AS table_name, strlen(concat(trade_name, email, status, channels, created_at, about))
        + coalesce(octet_length(site), 0) + 8 * list_count([merchant_id, parent_id]) + 4 * list_count([founded]) AS size
    FROM merchants
    UNION ALL SELECT 'agreements', strlen(concat(title, rate, starts_on, terms)) + coalesce(octet_length(seal), 0)
        + 8 * list_count([merchant_id]) + 4 * list_count([agreement_no]) + 16 * list_count([fee])
    FROM agreements
    UNION ALL SELECT 'payments', strlen(concat(currency, pay_method, paid_at, hold_time, memo, details))
        + coalesce(octet_length(token), 0) + 8 * list_count([payment_id, merchant_id, referrer_id, flags, fx_rate])
        + 4 * list_count([agreement_no]) + 16 * list_count([amount, trace_no])
    FROM payments
    UNION ALL SELECT 'documents', strlen(concat(text, lang, source)) + 8 * list_count([doc_id, n_chars]) FROM documents
)
SELECT table_name, count(size) AS row_count, coalesce(sum(size), 0)::BIGINT AS content_bytes,
    coalesce(max(size), 0) AS largest_row_bytes,
    ((content_bytes * 100 + 524288) // 1048576 * 0.01)::DECIMAL(20, 2) AS size_mb
FROM unnest(['merchants', 'agreements', 'payments', 'documents']) AS names(table_name)
LEFT JOIN sizes USING (table_name)
GROUP BY table_name
