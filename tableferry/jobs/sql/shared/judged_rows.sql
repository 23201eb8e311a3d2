-- Every row with the reasons for which the target would refuse it, and its values by column name.
SELECT table_name, owner AS merchant_id, row_key,
    list_sort(list_distinct(flatten(list([
        if(breaks_not_null, 'not_null:' || column_name, NULL),
        if(breaks_enum, 'enum:' || column_name, NULL),
        if(breaks_fit, 'fit:' || column_name, NULL)
    ])))) AS reasons,
    map(list(column_name), list(value)) AS cells
FROM {{judged_cells}} GROUP BY table_name, row_no, owner, row_key
