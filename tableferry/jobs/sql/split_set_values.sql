SELECT merchant_id,
    if(channels IS NULL, NULL, [member FOR member IN declared IF list_contains(pieces, member)]) AS members,
    list_sort(list_distinct([piece FOR piece IN pieces IF NOT list_contains(declared, piece)])) AS unknown_members
FROM (
    SELECT *, ['web', 'point', 'phone', 'mail order'] AS declared,
        if(channels = '', [], string_split(channels, ',')) AS pieces
    FROM merchants
)
