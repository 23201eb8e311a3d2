WITH selected AS (
    SELECT table_name, target_table FROM {{select_relations}}
    WHERE db_name = 'paydesk' AND table_name IN ('merchants', 'agreements', 'payments')
), source AS (
    FROM {{judged_rows}} SEMI JOIN selected USING (table_name)
), judged AS (
    FROM source WHERE len(reasons) = 0
), identities AS (
    SELECT table_name, first(column_name ORDER BY ordinal_position, column_name) AS identity_column
    FROM catalog_columns WHERE db_name = 'paydesk' AND extra = 'auto_increment' GROUP BY ALL
), keys AS {{key_verdicts}}, foreign_keys AS {{foreign_key_verdicts}}
SELECT table_name, target_table, count(reasons) AS source_rows,
    count(*) FILTER (len(reasons) = 0) AS loaded_rows, count(*) FILTER (len(reasons) > 0) AS rejected_rows,
    (SELECT count(*) FROM keys k WHERE k.table_name = s.table_name AND violations > 0) AS keys_refused,
    (SELECT count(*) FROM foreign_keys k WHERE k.target_table = s.target_table
        AND NOT accepted) AS foreign_keys_refused,
    max(try_cast(cells[identity_column] AS BIGINT)) FILTER (len(reasons) = 0) AS identity_value
FROM selected s LEFT JOIN source USING (table_name) LEFT JOIN identities USING (table_name)
GROUP BY s.table_name, s.target_table
