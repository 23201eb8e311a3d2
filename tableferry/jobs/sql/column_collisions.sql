SELECT db_name, table_name,
    left(target_column, list_max([n FOR n IN range(64) IF strlen(left(target_column, n)) <= 63])) AS cut_name,
    list(column_name ORDER BY column_name) AS source_columns
FROM {{resolve_column_names}} JOIN job_configs USING (db_name)
WHERE (coalesce(len(include_tables), 0) = 0 OR list_contains(include_tables, table_name))
    AND NOT coalesce(list_contains(exclude_tables, table_name), false)
GROUP BY 1, 2, 3 HAVING count(*) > 1
