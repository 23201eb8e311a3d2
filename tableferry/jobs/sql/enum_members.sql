-- A string is closed if it has an even number of quotes.
SELECT db_name, table_name, column_name, member_no::INT AS member_no, base AS kind,
    replace(written[2:-2], '''''', '''') AS member
FROM (
    SELECT *, unnest(strings) AS written, generate_subscripts(strings, 1) AS member_no
    FROM (SELECT *, regexp_extract_all(column_type, $$'(?:[^']|'')*'?$$) AS strings FROM {{declarations}})
    WHERE column_type ILIKE 'enum(%' OR column_type ILIKE 'set(%'
)
WHERE (length(written) - length(replace(written, '''', ''))) % 2 = 0
