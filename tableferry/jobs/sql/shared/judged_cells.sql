-- Every value, with the declared rules that it breaks.
WITH declared AS (
    SELECT *, [size::INT FOR size IN regexp_extract_all(if(base IN ('enum', 'set'), '', arguments), '\d+')] AS sizes
    FROM {{declarations}}
    JOIN {{map_column_types}} USING (db_name, table_name, column_name)
    LEFT JOIN (SELECT db_name, table_name, column_name, list(member) AS members FROM {{enum_members}} GROUP BY ALL)
        USING (db_name, table_name, column_name)
    WHERE db_name = 'paydesk'
)
SELECT table_name, column_name, row_no, owner, row_key, value, members, base IS NOT NULL AS is_declared,
    value IS NULL AND upper(is_nullable) = 'NO' AS breaks_not_null,
    value IS NOT NULL AND base = 'enum' AND NOT list_contains(coalesce(members, []), value) AS breaks_enum,
    value IS NOT NULL AND is_declared AND NOT CASE
        WHEN target_type = 'smallint' THEN try_cast(value AS SMALLINT) IS NOT NULL
        WHEN target_type = 'int' THEN try_cast(value AS INT) IS NOT NULL
        WHEN target_type = 'bigint' THEN try_cast(value AS BIGINT) IS NOT NULL
        WHEN base = 'decimal' THEN regexp_full_match(value, '-?\d+(\.\d+)?')
            AND length(ltrim(split_part(value, '.', 1), '-0')) <= sizes[1] - sizes[2]
        WHEN base IN ('char', 'varchar') THEN length(value) <= sizes[1]
        WHEN base IN ('enum', 'set') THEN length(value) <= 255
        WHEN base = 'bit' THEN try_cast(value AS HUGEINT) BETWEEN 0 AND (1::HUGEINT << sizes[1]) - 1
        WHEN base = 'time' THEN regexp_full_match(value, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00')
        WHEN base NOT IN ('date', 'datetime') OR value IN ('0000-00-00', '0000-00-00 00:00:00') THEN true
        ELSE value >= '0001' AND try_cast(value[:10] AS DATE) IS NOT NULL AND regexp_full_match(
            value, '\d{4}-\d\d-\d\d' || if(base = 'date', '', ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'))
    END AS breaks_fit
FROM {{cells}} LEFT JOIN declared USING (db_name, table_name, column_name)
