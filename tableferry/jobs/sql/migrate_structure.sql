SELECT db_name, table_name,
    CASE WHEN count(target_type) = count(*) THEN
        'CREATE TABLE IF NOT EXISTS ' || quoted_table || '(' || string_agg(
            '"' || replace(target_column, '"', '""') || '" ' || target_type, ',' ORDER BY ordinal_position, column_name
        ) || ');'
    END AS ddl,
    count(*) AS column_count, count(*) - count(target_type) AS unmapped_columns
FROM {{built_tables}}
JOIN catalog_columns USING (db_name, table_name)
JOIN {{resolve_column_names}} USING (db_name, table_name, column_name)
JOIN {{map_column_types}} USING (db_name, table_name, column_name)
GROUP BY db_name, table_name, quoted_table
