SELECT db_name, table_name, column_name, CASE
    WHEN base IN ('tinyint', 'smallint', 'year') THEN if(widened, 'int', 'smallint')
    WHEN base IN ('mediumint', 'int') THEN if(widened, 'bigint', 'int')
    WHEN base IN ('bigint', 'json', 'date') THEN base
    WHEN base = 'float' THEN if(widened, 'double precision', 'real')
    WHEN base = 'double' THEN 'double precision'
    WHEN base IN ('enum', 'set') THEN 'character varying(255)'
    WHEN base IN ('binary', 'varbinary', 'tinyblob', 'blob', 'mediumblob', 'longblob') THEN 'bytea'
    WHEN base IN ('tinytext', 'text', 'mediumtext', 'longtext') THEN 'text'
    WHEN base IN ('geometry', 'point', 'linestring', 'polygon') THEN 'geometry'
    WHEN base IN ('decimal', 'numeric', 'time') THEN base || arguments
    WHEN base = 'char' THEN 'character' || if(arguments = '(0)', '(1)', arguments)
    WHEN base = 'varchar' THEN 'character varying' || if(arguments = '(0)', '(1)', arguments)
    WHEN base = 'bit' THEN 'bit varying' || arguments
    WHEN base IN ('datetime', 'timestamp') THEN 'timestamp' || arguments
END AS target_type
FROM {{declarations}}
