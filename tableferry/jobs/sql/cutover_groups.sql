WITH RECURSIVE ties AS (
    SELECT db_name, child AS one, parent AS other FROM {{table_ties}}
    UNION SELECT db_name, parent, child FROM {{table_ties}}
), reach AS (
    SELECT db_name, table_name, table_name AS one FROM catalog_tables WHERE table_type = 'BASE TABLE'
    UNION SELECT db_name, table_name, other FROM reach JOIN ties USING (db_name, one)
)
SELECT r.db_name, r.table_name, min(one) AS group_name, count(*) AS group_tables,
    sum(coalesce(data_length, 0))::BIGINT AS group_bytes
FROM reach r JOIN catalog_tables t ON t.db_name = r.db_name AND t.table_name = r.one
GROUP BY ALL
