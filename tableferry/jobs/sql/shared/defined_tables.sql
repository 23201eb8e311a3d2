-- The built tables that have a definition.
SELECT db_name, table_name, target_schema, target_table, quoted_table
FROM {{built_tables}}
JOIN {{select_relations}} USING (db_name, table_name)
JOIN {{migrate_structure}} USING (db_name, table_name)
WHERE ddl IS NOT NULL
