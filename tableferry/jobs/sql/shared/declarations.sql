-- Each declared column with the parts of its type.
SELECT *,
    lower(regexp_extract(column_type, '^[A-Za-z]*')) AS base,
    regexp_extract(column_type, '^[A-Za-z]*(\([^)]*\))', 1) AS arguments,
    regexp_matches(column_type, '(^| )(unsigned|zerofill)( |$)') AS widened
FROM catalog_columns
