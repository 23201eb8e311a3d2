-- The rename entries that are switched on, with their place in the list.
SELECT db_name, entry_no, entry.old_name, entry.new_name, entry.column_renames
FROM (
    SELECT db_name, unnest(renames) AS entry, generate_subscripts(renames, 1) AS entry_no
    FROM job_configs WHERE enable_extra_config
)
