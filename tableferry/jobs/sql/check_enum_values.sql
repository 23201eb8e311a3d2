SELECT table_name, column_name, value AS bad_value, row_count, [
    member FOR member IN members
    IF translate(trim(member, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
][1] AS likely_member
FROM (SELECT table_name, column_name, value, members, count(*) AS row_count FROM {{judged_cells}} WHERE breaks_enum
    GROUP BY ALL)
