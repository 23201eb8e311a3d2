WITH keys AS (
    SELECT db_name, table_name, key_name,
        list(coalesce(new_column, column_name, key_expression) ORDER BY seq_in_index) AS key_columns,
        first(coalesce(new_column, column_name, 'expr') ORDER BY seq_in_index) AS first_column,
        first(non_unique ORDER BY seq_in_index) = 0 AS is_unique,
        first(index_type ORDER BY seq_in_index) AS index_type,
        bool_or(prefix_length IS NOT NULL) AS has_prefix,
        row_number() OVER (PARTITION BY db_name, table_name ORDER BY min(listing_no), key_name) - 1 AS key_no
    FROM catalog_indexes LEFT JOIN {{column_renames}} USING (db_name, table_name, column_name)
    GROUP BY db_name, table_name, key_name
)
SELECT db_name, table_name, key_name, key_columns, lower(key_name) = 'primary' AS is_primary, is_unique, has_prefix,
    CASE index_type WHEN 'HASH' THEN 'HASH' WHEN 'SPATIAL' THEN 'GIST' WHEN 'FULLTEXT' THEN 'GIN' ELSE 'BTREE' END
        AS index_method,
    CASE WHEN NOT is_primary THEN
        coalesce(target_schema, db_name) || '_' || coalesce(new_table, table_name) || '_' || first_column || key_no
        || '_idx'
    END AS index_name
FROM keys LEFT JOIN job_configs USING (db_name) LEFT JOIN {{table_renames}} USING (db_name, table_name)
