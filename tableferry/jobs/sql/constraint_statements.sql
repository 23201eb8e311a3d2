WITH defined AS {{defined_tables}}, named AS (
    SELECT *, '"' || replace(target_column, '"', '""') || '"' AS quoted_column
    FROM catalog_columns
    JOIN {{resolve_column_names}} USING (db_name, table_name, column_name)
    JOIN {{resolve_defaults}} USING (db_name, table_name, column_name)
), clauses (db_name, table_name, kind, object_name, clause) AS (
    SELECT db_name, table_name, 'enum', column_name, 'ADD CHECK (' || quoted_column || ' IN ('
        || string_agg('''' || replace(member, '''', '''''') || '''', ',' ORDER BY member_no) || '))'
    FROM named JOIN {{enum_members}} USING (db_name, table_name, column_name)
    WHERE kind = 'enum' GROUP BY db_name, table_name, column_name, quoted_column
    UNION ALL
    SELECT db_name, table_name, 'not_null', column_name, 'ALTER COLUMN ' || quoted_column || ' SET NOT NULL'
    FROM named WHERE upper(is_nullable) = 'NO'
    UNION ALL
    SELECT db_name, table_name, 'default', column_name,
        'ALTER COLUMN ' || quoted_column || ' SET DEFAULT ' || default_sql
    FROM named
    UNION ALL
    SELECT db_name, table_name, 'identity', column_name,
        'ALTER COLUMN ' || quoted_column || ' ADD GENERATED BY DEFAULT AS IDENTITY'
    FROM named WHERE extra = 'auto_increment'
    QUALIFY row_number() OVER (PARTITION BY db_name, table_name ORDER BY ordinal_position, column_name) = 1
    UNION ALL
    SELECT d.db_name, table_name, origin || '_key', constraint_name,
        'ADD FOREIGN KEY ("' || list_reduce([replace(c, '"', '""') FOR c IN key_columns], lambda a, b: a || '","' || b)
        || '") REFERENCES "' || replace(target_schema, '"', '""') || '"."' || replace(referenced_table, '"', '""')
        || '"("' || list_reduce([replace(c, '"', '""') FOR c IN referenced_columns], lambda a, b: a || '","' || b)
        || '") ON UPDATE ' || coalesce(update_rule, 'NO ACTION') || ' ON DELETE ' || coalesce(delete_rule, 'NO ACTION')
    FROM {{foreign_key_specs}} k
    JOIN defined d ON d.db_name = k.db_name AND declared_on = if(origin = 'extra', d.target_table, table_name)
)
SELECT db_name, table_name, kind, object_name, 'ALTER TABLE ' || quoted_table || ' ' || clause || ';' AS constraint_sql
FROM clauses JOIN defined USING (db_name, table_name)
