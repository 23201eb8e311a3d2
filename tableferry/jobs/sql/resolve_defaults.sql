SELECT db_name, table_name, column_name, CASE
    WHEN column_default IS NULL OR column_default IN ('NULL', 'null') THEN 'NULL'
    WHEN column_default IN ('0000-00-00', '0000-00-00 00:00:00') THEN $$'-INFINITY'$$
    WHEN column_default IN ('CURRENT_DATE', 'CURRENT_TIME', 'CURRENT_TIMESTAMP', 'LOCALTIME', 'LOCALTIMESTAMP')
        OR regexp_full_match(column_default, 'CURRENT_TIMESTAMP\(\d\)') THEN column_default
    WHEN column_default = 'UTC_DATE' THEN $$(CURRENT_DATE AT TIME ZONE 'UTC')$$
    WHEN column_default = 'UTC_TIME' THEN $$(CURRENT_TIME AT TIME ZONE 'UTC')$$
    WHEN column_default = 'UTC_TIMESTAMP' THEN $$(NOW() AT TIME ZONE 'UTC')$$
    WHEN base = 'bit' THEN column_default
    ELSE '''' || if(base IN ('binary', 'varbinary', 'tinyblob', 'blob', 'mediumblob', 'longblob'), '\x', '')
        || replace(column_default, '''', '''''') || ''''
END AS default_sql
FROM {{declarations}}
