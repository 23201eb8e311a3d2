-- The first new name given to each column.
SELECT db_name, table_name, pair.old_name AS column_name, first(pair.new_name ORDER BY entry_no, place) AS new_column
FROM (
    SELECT db_name, old_name AS table_name, entry_no,
        unnest(column_renames) AS pair, generate_subscripts(column_renames, 1) AS place
    FROM {{rename_entries}}
)
WHERE pair.new_name IS NOT NULL GROUP BY ALL
