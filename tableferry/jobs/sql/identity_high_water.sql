SELECT table_name, column_name, max(try_cast(value AS BIGINT)) AS high_water,
    coalesce(high_water, 0) + 1 AS next_value, count(*) - count(value) AS awaiting_rows
FROM {{cells}} JOIN (
    SELECT db_name, table_name, first(column_name ORDER BY ordinal_position, column_name) AS column_name
    FROM catalog_columns WHERE extra = 'auto_increment' GROUP BY ALL
) USING (db_name, table_name, column_name)
GROUP BY table_name, column_name
