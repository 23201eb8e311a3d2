-- The selected tables whose structure is built, with their quoted target name.
SELECT db_name, table_name,
    '"' || replace(r.target_schema, '"', '""') || '"."' || replace(target_table, '"', '""') || '"' AS quoted_table
FROM {{select_relations}} r JOIN job_configs USING (db_name)
WHERE table_type = 'BASE TABLE' AND migrate_only_data IS NOT TRUE
