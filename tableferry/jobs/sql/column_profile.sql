WITH totals AS (
    SELECT table_name, {
        kind: any_value(typeof(COLUMNS(* EXCLUDE (table_name))[1])),
        row_count: count(COLUMNS(* EXCLUDE (table_name))),
        filled: count(COLUMNS(* EXCLUDE (table_name))[1]),
        found: list(DISTINCT COLUMNS(* EXCLUDE (table_name))[1])::VARCHAR[]
    } AS '\0'
    FROM (
        SELECT 'merchants' AS table_name, [COLUMNS(*)] AS '\0' FROM merchants
        UNION ALL BY NAME SELECT 'agreements' AS table_name, [COLUMNS(*)] AS '\0' FROM agreements
        UNION ALL BY NAME SELECT 'payments' AS table_name, [COLUMNS(*)] AS '\0' FROM payments
    )
    GROUP BY table_name
), distinct_values AS (
    SELECT table_name, column_name, total.kind, total.row_count, total.filled, unnest(total.found) AS value
    FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE total)
    WHERE total.row_count > 0
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, count(value) AS distinct_count,
    min(nullif(if(kind IN ('VARCHAR', 'BLOB'), NULL, value)::DOUBLE, 'NaN'::DOUBLE)) AS min_number,
    max(nullif(if(kind IN ('VARCHAR', 'BLOB'), NULL, value)::DOUBLE, 'NaN'::DOUBLE)) AS max_number,
    min(value) FILTER (kind = 'VARCHAR') AS min_text, max(value) FILTER (kind = 'VARCHAR') AS max_text,
    max(CASE kind WHEN 'VARCHAR' THEN length(value) WHEN 'BLOB' THEN octet_length(value::BLOB) END) AS max_length
FROM distinct_values GROUP BY ALL
