WITH RECURSIVE ties AS {{table_ties}}, reach AS (
    SELECT db_name, table_name, table_name AS child FROM catalog_tables WHERE table_type = 'BASE TABLE'
    UNION SELECT db_name, table_name, parent FROM reach JOIN ties USING (db_name, child)
), members AS (
    SELECT a.db_name, a.table_name, min(a.child) AS group_name, count(*) AS group_size
    FROM reach a JOIN reach b ON a.db_name = b.db_name AND a.child = b.table_name AND b.child = a.table_name
    GROUP BY ALL
), links AS (
    SELECT DISTINCT t.db_name, c.group_name AS dependent, p.group_name
    FROM ties t
    JOIN members c ON c.db_name = t.db_name AND c.table_name = t.child
    JOIN members p ON p.db_name = t.db_name AND p.table_name = t.parent
    WHERE c.group_name <> p.group_name
), levels AS (
    SELECT db_name, group_name, 0 AS level FROM members
    UNION SELECT db_name, dependent, level + 1 FROM levels JOIN links USING (db_name, group_name)
)
SELECT db_name, table_name, max(level) AS load_level, if(group_size > 1, group_name, NULL) AS cycle_name
FROM members JOIN levels USING (db_name, group_name) GROUP BY ALL
