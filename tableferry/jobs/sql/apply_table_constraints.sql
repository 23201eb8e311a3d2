WITH judged AS {{judged_rows}}, columns AS (
    SELECT table_name, column_name, any_value(is_nullable) AS is_nullable, any_value(base) AS base,
        count(*) FILTER (breaks_not_null) AS nulls, count(*) FILTER (breaks_enum) AS strangers
    FROM {{judged_cells}} JOIN {{declarations}} USING (table_name, column_name) WHERE db_name = 'paydesk' GROUP BY ALL
)
SELECT *, violations = 0 AS accepted FROM (
    FROM {{key_verdicts}}
    UNION ALL SELECT table_name, 'not_null', column_name, nulls FROM columns WHERE upper(is_nullable) = 'NO'
    UNION ALL SELECT table_name, 'enum', column_name, strangers FROM columns WHERE base = 'enum'
)
