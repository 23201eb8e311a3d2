SELECT table_name, column_name, CASE
        WHEN value IS NULL THEN 'null'
        WHEN value IN ('0000-00-00', '0000-00-00 00:00:00') THEN 'zero'
        WHEN NOT regexp_full_match(value, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?') THEN 'malformed'
        WHEN value[1:4] = '0000' OR value[6:7] = '00' OR value[9:10] = '00' THEN 'half_zero'
        WHEN try_cast(value[:10] AS DATE) IS NULL OR value[12:13] > '23' OR value[15:16] > '59' OR value[18:19] > '59'
            THEN 'impossible'
        ELSE 'valid'
    END AS verdict,
    count(*) AS row_count, min(value) AS least_value, max(value) AS greatest_value
FROM (
    SELECT 'merchants' AS table_name, 'created_at' AS column_name, created_at AS value FROM merchants
    UNION ALL SELECT 'agreements', 'starts_on', starts_on FROM agreements
    UNION ALL SELECT 'payments', 'paid_at', paid_at FROM payments
)
GROUP BY ALL
