SELECT table_name, target_table,
    coalesce((
        SELECT list(column_name ORDER BY ordinal_position, column_name) FROM catalog_columns c
        WHERE c.db_name = t.db_name AND c.table_name = t.table_name
    ), []) AS field_list,
    rows_cnt, (((data_length::HUGEINT * 100 + 524288) // 1048576)::BIGINT * 0.01)::DECIMAL(20, 2) AS table_data_size
FROM catalog_tables t
JOIN {{select_relations}} USING (db_name, table_name)
JOIN (
    SELECT 'merchants' AS table_name, count(*) AS rows_cnt FROM merchants
    UNION ALL SELECT 'agreements', count(*) FROM agreements
    UNION ALL SELECT 'payments', count(*) FROM payments
) USING (table_name)
WHERE db_name = 'paydesk'
