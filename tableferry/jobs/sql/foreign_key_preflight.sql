WITH keys AS (
    SELECT db_name, table_name, constraint_name,
        first(referenced_db_name ORDER BY ordinal_position) AS parent_db,
        first(referenced_table_name ORDER BY ordinal_position) AS parent,
        list_sort(list_distinct(list(referenced_column_name))) AS referenced
    FROM catalog_key_usage WHERE referenced_table_name IS NOT NULL GROUP BY ALL
), classes AS {{classify_columns}}, pairs AS (
    SELECT k.db_name, k.table_name, k.constraint_name,
        count(c.value_class || p.value_class) < count(*) AS missing, bool_or(c.value_class <> p.value_class) AS unlike
    FROM keys k
    JOIN catalog_key_usage u USING (db_name, table_name, constraint_name)
    LEFT JOIN classes c ON c.db_name = k.db_name AND c.table_name = k.table_name AND c.column_name = u.column_name
    LEFT JOIN classes p ON p.db_name = k.db_name AND p.table_name = k.parent
    AND p.column_name = u.referenced_column_name
    WHERE u.referenced_table_name IS NOT NULL GROUP BY ALL
), unique_keys AS (
    SELECT db_name, table_name, list_sort(list_distinct(list(column_name))) AS indexed
    FROM catalog_indexes GROUP BY db_name, table_name, key_name
    HAVING bool_and(non_unique = 0) AND count(column_name) = count(*)
), selected AS (FROM {{select_relations}} WHERE table_type = 'BASE TABLE')
SELECT db_name, table_name, constraint_name, CASE
    WHEN NOT EXISTS (FROM selected s WHERE s.db_name = k.db_name
        AND s.table_name = k.table_name) THEN 'child_not_selected'
    WHEN parent_db IS DISTINCT FROM db_name THEN 'other_database'
    WHEN NOT EXISTS (
        FROM catalog_tables t WHERE t.db_name = k.db_name AND t.table_name = k.parent AND table_type = 'BASE TABLE'
    ) THEN 'parent_missing'
    WHEN NOT EXISTS (FROM selected s WHERE s.db_name = k.db_name AND s.table_name = k.parent) THEN 'parent_not_selected'
    WHEN missing THEN 'column_missing'
    WHEN NOT EXISTS (
        FROM unique_keys u WHERE u.db_name = k.db_name AND u.table_name = k.parent AND u.indexed = k.referenced
    ) THEN 'no_unique_key'
    WHEN unlike THEN 'type_mismatch'
    ELSE 'ok'
END AS verdict
FROM keys k JOIN pairs USING (db_name, table_name, constraint_name)
