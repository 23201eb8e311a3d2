WITH renamed AS (
    SELECT db_name, table_name, column_name,
        coalesce(new_table, table_name) AS target_table, coalesce(new_column, column_name) AS target_column
    FROM catalog_columns
    LEFT JOIN {{table_renames}} USING (db_name, table_name)
    LEFT JOIN {{column_renames}} USING (db_name, table_name, column_name)
), origins AS (
    SELECT db_name, new_name AS target_table, first(old_name ORDER BY entry_no) AS origin
    FROM {{rename_entries}} WHERE old_name IS NOT NULL GROUP BY ALL
)
SELECT renamed.*, coalesce(origin, target_table) AS traced_table
FROM renamed LEFT JOIN origins USING (db_name, target_table)
