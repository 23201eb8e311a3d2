WITH facts AS (
    SELECT t.*, s.target_table IS NOT NULL AS selected, selected
        AND t.table_type = 'BASE TABLE' AS moving, unmapped, keyed
    FROM catalog_tables t
    LEFT JOIN {{select_relations}} s USING (db_name, table_name)
    LEFT JOIN (
        SELECT db_name, table_name, count(*) - count(target_type) AS unmapped FROM {{map_column_types}} GROUP BY ALL
    ) USING (db_name, table_name)
    LEFT JOIN (
        SELECT DISTINCT db_name, table_name, true AS keyed FROM catalog_indexes WHERE lower(key_name) = 'primary'
    ) USING (db_name, table_name)
)
SELECT db_name,
    count(*) FILTER (table_type = 'BASE TABLE') AS table_count,
    count(*) FILTER (table_type = 'VIEW') AS view_count,
    count(*) FILTER (moving) AS selected_tables,
    count(*) FILTER (selected AND table_type = 'VIEW') AS selected_views,
    (((coalesce(sum(data_length) FILTER (moving), 0) * 100 + 524288) // 1048576)::BIGINT * 0.01)::DECIMAL(20,
        2) AS size_mb,
    count(*) FILTER (moving AND keyed IS NULL) AS keyless_tables,
    count(*) FILTER (moving AND unmapped IS NULL) AS unreadable_tables,
    coalesce(sum(unmapped) FILTER (moving), 0)::BIGINT AS unmapped_columns,
    selected_tables > 0 AND unreadable_tables = 0 AND unmapped_columns = 0 AS ready
FROM facts GROUP BY db_name
