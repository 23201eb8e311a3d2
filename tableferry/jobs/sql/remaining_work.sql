WITH needed AS (
    SELECT db_name, NULL::VARCHAR AS table_name, 'structure' AS stage, NULL::BIGINT AS table_rows FROM job_configs
    UNION ALL
    SELECT db_name, NULL, unnest(['foreign_keys', 'views']), NULL FROM job_configs WHERE migrate_only_data IS NOT TRUE
    UNION ALL
    SELECT db_name, table_name, unnest(['load', 'constraints']), table_rows
    FROM {{select_relations}} JOIN catalog_tables USING (db_name, table_name, table_type)
    WHERE table_type = 'BASE TABLE'
)
SELECT n.db_name, n.table_name, n.stage, status AS last_status, if(n.stage = 'load', table_rows, NULL) AS rows_to_load
FROM needed n LEFT JOIN {{ledger_state}} s
    ON s.db_name = n.db_name AND s.table_name IS NOT DISTINCT FROM n.table_name AND s.stage = n.stage
WHERE status IS DISTINCT FROM 'done'
