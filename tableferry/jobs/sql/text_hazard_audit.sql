WITH texts AS (
    SELECT 'merchants' AS table_name, column_name, value FROM merchants
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (trade_name, email, status, channels, created_at, about))
    UNION ALL SELECT 'agreements', column_name, value FROM agreements
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (title, rate, starts_on, terms))
    UNION ALL SELECT 'payments', column_name, value FROM payments
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (currency, pay_method, paid_at, hold_time, memo, details))
    UNION ALL SELECT 'documents', column_name, value FROM documents
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (text, lang, source))
)
SELECT table_name, column_name, count(value) AS filled,
    count(*) FILTER (contains(value, chr(0))) AS with_nul,
    coalesce(sum(len(string_split(value, chr(0))) - 1), 0)::BIGINT AS nul_characters,
    count(*) FILTER (contains(value, '\')) AS with_backslash,
    count(*) FILTER (regexp_matches(value, '[\t\n\r]')) AS with_separator,
    count(*) FILTER (value = '\N') AS like_null,
    count(*) FILTER (regexp_matches(value, '[\x{10000}-\x{10FFFF}]')) AS with_four_bytes
FROM texts GROUP BY ALL
