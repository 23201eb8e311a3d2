SELECT table_name, column_name, count(value) AS filled, count(*) FILTER (breaks_fit) AS misfits
FROM {{judged_cells}} WHERE is_declared GROUP BY ALL
