SELECT db_name, table_name, column_name,
    CASE
        WHEN base IN ('geometry', 'point', 'linestring', 'polygon', 'multipoint', 'multilinestring', 'multipolygon',
            'geometrycollection', 'geomcollection') THEN 'spatial'
        WHEN base IN ('binary', 'varbinary', 'tinyblob', 'blob', 'mediumblob', 'longblob') THEN 'binary'
        WHEN base = 'bit' THEN 'bit'
        WHEN base IN ('date', 'datetime', 'timestamp') THEN 'datetime'
        WHEN base IN ('tinyint', 'smallint', 'mediumint', 'int', 'bigint', 'decimal', 'numeric', 'float', 'double')
            THEN 'numeric'
        ELSE 'text'
    END AS value_class,
    value_class IN ('binary', 'spatial') AS needs_decoding,
    value_class = 'text' AND lower(coalesce(source_charset, '')) IN ('utf-8', 'utf8', 'utf8mb3',
        'utf8mb4') AS strips_nul
FROM {{declarations}} LEFT JOIN job_configs USING (db_name)
