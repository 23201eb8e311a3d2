SELECT db_name, table_name, NULL AS column_name,
    'COMMENT ON TABLE ' || quoted_table || ' IS ''' || replace(coalesce(table_comment, ''), '''', '''''') || ''';'
        AS comment_sql
FROM {{built_tables}} JOIN catalog_tables USING (db_name, table_name)
UNION ALL
SELECT db_name, table_name, column_name,
    'COMMENT ON COLUMN ' || quoted_table || '."' || replace(target_column, '"', '""') || '" IS '''
        || replace(column_comment, '''', '''''') || ''';'
FROM {{built_tables}}
JOIN catalog_columns USING (db_name, table_name)
JOIN {{resolve_column_names}} USING (db_name, table_name, column_name)
WHERE column_comment <> ''
