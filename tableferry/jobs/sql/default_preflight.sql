WITH defaults AS (
    SELECT *, column_default AS value,
        try_cast(split_part(arguments[2:-2], ',', 1) AS INT) AS size,
        coalesce(try_cast(split_part(arguments[2:-2], ',', 2) AS INT), 0) AS scale
    FROM {{declarations}}
    JOIN {{classify_columns}} USING (db_name, table_name, column_name)
    JOIN {{map_column_types}} USING (db_name, table_name, column_name)
    JOIN {{resolve_defaults}} USING (db_name, table_name, column_name)
    LEFT JOIN (SELECT db_name, table_name, column_name, list(member) AS members FROM {{enum_members}} GROUP BY ALL)
        USING (db_name, table_name, column_name)
    WHERE column_default IS NOT NULL
)
SELECT db_name, table_name, column_name, column_type, column_default, CASE
    WHEN default_sql = 'NULL' THEN 'ok'
    WHEN (value_class = 'numeric' OR base = 'year') AND try_cast(value AS DOUBLE) IS NULL THEN 'not_a_number'
    WHEN target_type LIKE '%int' AND NOT regexp_full_match(value, '[-+]?\d+') THEN 'not_an_integer'
    WHEN target_type = 'smallint' AND try_cast(value AS SMALLINT) IS NULL
        OR target_type = 'int' AND try_cast(value AS INT) IS NULL
        OR target_type = 'bigint' AND try_cast(value AS BIGINT) IS NULL
        OR target_type = 'real' AND abs(try_cast(value AS DOUBLE)) > 3.4028235e38
        OR base IN ('decimal', 'numeric') AND abs(round(try_cast(value AS DOUBLE), scale)) >= 10 ** (size - scale)
        THEN 'out_of_range'
    WHEN base = 'time' AND default_sql LIKE '''%'
        AND NOT (regexp_full_match(value, '\d\d:\d\d:\d\d(\.\d{1,6})?') AND try_cast(value AS TIME) IS NOT NULL)
        THEN 'not_a_time'
    WHEN base = 'json' AND NOT json_valid(value) THEN 'not_json'
    WHEN value_class = 'datetime' AND default_sql LIKE '''%' AND try_cast(default_sql[2:-2] AS TIMESTAMP) IS NULL
        THEN 'not_a_date'
    WHEN value_class = 'binary' AND NOT regexp_full_match(value, '([[:xdigit:]]{2})*') THEN 'not_hex'
    WHEN base = 'bit' AND NOT regexp_full_match(value, $$b'[01]+'$$) THEN 'not_bits'
    WHEN base = 'enum' AND NOT list_contains(coalesce(members, []), value) THEN 'not_a_member'
    WHEN base IN ('char', 'varchar') AND length(value) > 1 AND length(value) > size THEN 'too_long'
    WHEN base = 'bit' AND length(value) - 3 > size THEN 'too_long'
    ELSE 'ok'
END AS verdict
FROM defaults
