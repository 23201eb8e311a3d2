WITH keys AS (
    SELECT *, if(is_unique OR index_method = 'HASH' AND len(key_columns) > 1, 'BTREE', index_method) AS method
    FROM {{index_specs}} JOIN {{defined_tables}} USING (db_name, table_name)
), renames AS (
    SELECT db_name, table_name, map(list(column_name), list(new_column)) AS new_names
    FROM {{column_renames}} WHERE column_name IS NOT NULL GROUP BY ALL
), parts AS (
    SELECT db_name, table_name, key_name, seq_in_index,
        '"' || replace(target_column, '"', '""') || '"' AS quoted_column,
        [
            if(piece NOT LIKE '`%`', piece,
                '"' || replace(coalesce(new_names[piece[2:-2]], replace(piece[2:-2], '``', '`')), '"', '""') || '"')
            FOR piece IN regexp_extract_all(key_expression, $$(?s)'(?:[^'\\]|\\.)*'|`(?:[^`]|``)*`|.$$)
        ] AS pieces,
        CASE
            WHEN is_primary THEN quoted_column
            WHEN column_name IS NULL THEN '(' || array_to_string(pieces, '') || ')'
            WHEN method = 'GIN' THEN 'to_tsvector(''simple'',' || quoted_column || ')'
            WHEN prefix_length IS NULL OR method = 'GIST' THEN quoted_column
            ELSE 'substr(' || quoted_column || ',1,' || prefix_length || ')'
        END AS part
    FROM catalog_indexes
    JOIN keys USING (db_name, table_name, key_name)
    LEFT JOIN {{resolve_column_names}} USING (db_name, table_name, column_name)
    LEFT JOIN renames USING (db_name, table_name)
), listed AS (
    SELECT db_name, table_name, key_name,
        if(count(part) = count(*), string_agg(part, ',' ORDER BY seq_in_index), NULL) AS parts
    FROM parts GROUP BY ALL
)
SELECT db_name, table_name, key_name, CASE
    WHEN is_primary THEN 'ALTER TABLE ' || quoted_table || ' ADD PRIMARY KEY(' || parts || ');'
    ELSE 'CREATE ' || if(is_unique, 'UNIQUE ', '') || 'INDEX "' || replace(index_name, '"', '""') || '" ON '
        || quoted_table || ' USING ' || method || ' (' || parts || ');'
END AS index_sql
FROM keys JOIN listed USING (db_name, table_name, key_name)
