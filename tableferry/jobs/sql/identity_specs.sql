SELECT db_name, table_name, target_table, target_column, target_table || '_' || target_column || '_seq' AS sequence_name
FROM catalog_columns JOIN {{resolve_column_names}} USING (db_name, table_name, column_name)
WHERE extra = 'auto_increment'
QUALIFY row_number() OVER (PARTITION BY db_name, table_name ORDER BY ordinal_position, column_name) = 1
