-- The orphans of each foreign key, among the judged rows given as "judged".
WITH names AS (
    SELECT table_name, coalesce(new_table, table_name) AS target_table,
        map(list(coalesce(new_column, column_name)), list(column_name)) AS source_of
    FROM (SELECT DISTINCT 'paydesk' AS db_name, table_name, unnest(map_keys(cells)) AS column_name FROM judged)
    LEFT JOIN {{table_renames}} USING (db_name, table_name)
    LEFT JOIN {{column_renames}} USING (db_name, table_name, column_name)
    GROUP BY ALL
), keys AS (
    SELECT row_number() OVER (ORDER BY origin, declared_on, constraint_name) AS key_no, k.*,
        c.table_name AS child, [c.source_of[name] FOR name IN key_columns] AS child_columns,
        p.table_name AS parent, [p.source_of[name] FOR name IN referenced_columns] AS parent_columns
    FROM {{foreign_key_specs}} k
    LEFT JOIN names c ON c.target_table = k.target_table
    LEFT JOIN names p ON p.target_table = k.referenced_table
    WHERE db_name = 'paydesk'
), children AS (
    SELECT key_no, [cells[name] FOR name IN child_columns] AS key FROM keys JOIN judged ON table_name = child
), parents AS (
    SELECT DISTINCT key_no, [cells[name] FOR name IN parent_columns] AS key, true AS held
    FROM keys JOIN judged ON table_name = parent
), counts AS (
    SELECT key_no, count(key) AS checked_rows, count(key) FILTER (held IS NULL) AS orphan_rows,
        count(DISTINCT key) FILTER (held IS NULL) AS orphan_keys
    FROM keys
    LEFT JOIN (FROM children WHERE list_count(key) = len(key)) USING (key_no)
    LEFT JOIN parents USING (key_no, key)
    WHERE list_count(child_columns || parent_columns) = 2 * len(key_columns) GROUP BY ALL
)
SELECT origin, declared_on, constraint_name, target_table, referenced_table, checked_rows, orphan_rows, orphan_keys,
    coalesce(orphan_rows = 0, false) AS accepted
FROM keys LEFT JOIN counts USING (key_no)
