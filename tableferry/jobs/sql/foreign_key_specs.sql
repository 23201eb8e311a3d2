WITH parts AS (
    SELECT k.db_name, 'catalog' AS origin, k.table_name AS declared_on, k.constraint_name,
        coalesce(t.new_table, k.table_name) AS target_table, k.ordinal_position AS place,
        coalesce(c.new_column, k.column_name) AS key_column,
        coalesce(pt.new_table, k.referenced_table_name) AS parent,
        coalesce(pc.new_column, k.referenced_column_name) AS parent_column, r.update_rule, r.delete_rule
    FROM (FROM catalog_key_usage SEMI JOIN catalog_columns USING (db_name, table_name, column_name)) k
    LEFT JOIN catalog_ref_rules r ON r.db_name = k.db_name AND r.constraint_name = k.constraint_name
    LEFT JOIN {{table_renames}} t ON t.db_name = k.db_name AND t.table_name = k.table_name
    LEFT JOIN {{table_renames}} pt ON pt.db_name = k.db_name AND pt.table_name = k.referenced_table_name
    LEFT JOIN {{column_renames}} c
        ON c.db_name = k.db_name AND c.table_name = k.table_name AND c.column_name = k.column_name
    LEFT JOIN {{column_renames}} pc
        ON pc.db_name = k.db_name AND pc.table_name = k.referenced_table_name
            AND pc.column_name = k.referenced_column_name
    WHERE k.referenced_db_name = k.db_name
    UNION ALL
    SELECT db_name, 'extra', e.table_name, e.constraint_name, e.table_name, place, e.column_name,
        e.referenced_table_name, e.referenced_column_name, e.update_rule, e.delete_rule
    FROM (
        SELECT db_name, unnest(extra_keys) AS e, generate_subscripts(extra_keys, 1) AS place
        FROM job_configs WHERE enable_extra_config
    )
    WHERE e.table_name IS NOT NULL AND e.constraint_name IS NOT NULL
)
SELECT db_name, origin, declared_on, constraint_name, target_table, list(key_column ORDER BY place) AS key_columns,
    first(parent ORDER BY place) AS referenced_table, list(parent_column ORDER BY place) AS referenced_columns,
    upper(first(update_rule ORDER BY place)) AS update_rule, upper(first(delete_rule ORDER BY place)) AS delete_rule
FROM parts GROUP BY db_name, origin, declared_on, constraint_name, target_table
