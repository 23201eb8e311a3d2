SELECT db_name, table_name, table_type, coalesce(target_schema, db_name) AS target_schema,
    CASE WHEN table_type = 'VIEW' THEN table_name ELSE coalesce(new_table, table_name) END AS target_table
FROM catalog_tables
JOIN job_configs USING (db_name)
LEFT JOIN {{table_renames}} USING (db_name, table_name)
WHERE table_type IN ('BASE TABLE', 'VIEW')
    AND (coalesce(len(include_tables), 0) = 0 OR list_contains(include_tables, table_name))
    AND NOT coalesce(list_contains(exclude_tables, table_name), false)
