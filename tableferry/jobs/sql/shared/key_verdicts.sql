-- The rows that break each declared primary or unique key, among the judged rows given as "judged".
WITH keys AS (
    SELECT table_name, key_name, lower(key_name) = 'primary' AS is_primary,
        list({name: column_name, length: prefix_length} ORDER BY seq_in_index) AS parts
    FROM catalog_indexes WHERE db_name = 'paydesk' GROUP BY table_name, key_name
    HAVING (is_primary OR bool_and(non_unique = 0)) AND count(column_name) = count(*)
), shared AS (
    SELECT table_name, key_name, is_primary,
        [coalesce(left(cells[part.name], part.length), cells[part.name]) FOR part IN parts] AS key, count(*) AS holders
    FROM judged JOIN keys USING (table_name)
    WHERE list_has_all(map_keys(cells), [part.name FOR part IN parts]) GROUP BY 1, 2, 3, 4
)
SELECT table_name, if(is_primary, 'primary_key', 'unique') AS kind, key_name AS constraint_name,
    coalesce(sum(holders) FILTER (if(list_count(key) = len(key), holders > 1, is_primary)), 0)::BIGINT AS violations
FROM shared GROUP BY ALL
