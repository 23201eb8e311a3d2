WITH selected AS {{select_relations}}, claims AS (
    SELECT db_name, 'relation' AS sort, target_table AS name FROM selected
    UNION ALL
    SELECT db_name, 'index', index_name FROM {{index_specs}} JOIN selected USING (db_name, table_name)
    WHERE table_type = 'BASE TABLE' AND index_name IS NOT NULL
    UNION ALL
    SELECT db_name, 'sequence', sequence_name FROM {{identity_specs}} JOIN selected USING (db_name, table_name)
    WHERE table_type = 'BASE TABLE'
)
SELECT db_name, left(name, list_max([n FOR n IN range(64) IF strlen(left(name, n)) <= 63])) AS cut_name,
    count(*) FILTER (sort = 'relation') AS relation_count,
    count(*) FILTER (sort = 'index') AS index_count,
    count(*) FILTER (sort = 'sequence') AS sequence_count
FROM claims GROUP BY 1, 2 HAVING count(*) > 1
