WITH RECURSIVE views AS (
    SELECT db_name, table_name AS view_name, create_view FROM catalog_tables WHERE table_type = 'VIEW'
), written AS (
    SELECT db_name, view_name,
        [replace(part[2:-2], '``', '`') FOR part IN regexp_extract_all(name, '`(?:[^`]|``)*`')] AS path
    FROM views, unnest(regexp_extract_all(
        create_view, '(?i)\b(?:from|join)[\s(]*(`(?:[^`]|``)*`(?:\.`(?:[^`]|``)*`)?)', 1)) AS found(name)
), reads AS (
    SELECT w.db_name, view_name AS reader, path[-1] AS relation, coalesce(t.table_type, 'missing') AS table_type
    FROM written w LEFT JOIN catalog_tables t
        ON t.db_name = w.db_name AND t.table_name = path[-1] AND t.db_name = coalesce(path[-2], w.db_name)
), reach AS (
    SELECT db_name, view_name, view_name AS reader, false AS moved FROM views
    UNION SELECT db_name, view_name, relation, true FROM reach JOIN reads USING (db_name, reader)
        WHERE table_type = 'VIEW'
), broken AS (
    SELECT db_name, reader FROM reads WHERE table_type NOT IN ('BASE TABLE', 'VIEW')
    UNION SELECT db_name, reader FROM reach WHERE moved AND reader = view_name
    UNION SELECT db_name, view_name FROM views WHERE create_view IS NULL
), sound AS (
    SELECT db_name, view_name FROM views
    ANTI JOIN (FROM reach SEMI JOIN broken USING (db_name, reader)) USING (db_name, view_name)
), levels AS (
    SELECT db_name, view_name, 0 AS level FROM sound
    UNION SELECT l.db_name, reader, level + 1
    FROM levels l
    JOIN reads r ON r.db_name = l.db_name AND r.relation = l.view_name
    JOIN sound s ON s.db_name = r.db_name AND s.view_name = r.reader
)
SELECT db_name, view_name, count(level) > 0 AS creatable, max(level) AS creation_level
FROM views LEFT JOIN levels USING (db_name, view_name) GROUP BY ALL
