-- Which base table refers to which other base table of its database.
WITH base AS (SELECT db_name, table_name FROM catalog_tables WHERE table_type = 'BASE TABLE')
SELECT DISTINCT k.db_name, k.table_name AS child, k.referenced_table_name AS parent
FROM catalog_key_usage k
JOIN base c ON c.db_name = k.db_name AND c.table_name = k.table_name
JOIN base p ON p.db_name = k.db_name AND p.table_name = k.referenced_table_name
WHERE k.referenced_db_name = k.db_name AND k.referenced_table_name <> k.table_name
