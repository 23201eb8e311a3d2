-- The first new name given to each table.
SELECT db_name, old_name AS table_name, first(new_name ORDER BY entry_no) AS new_table
FROM {{rename_entries}} WHERE new_name IS NOT NULL GROUP BY ALL
