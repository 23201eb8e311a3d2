-- An escape adds one byte, the null marker has two, and four tabs separate the fields.
SELECT merchant_id, trade_name, email, site, about, (
    4 + length(merchant_id::VARCHAR) + coalesce(3 + 2 * octet_length(site), 2) + list_sum([
        coalesce(strlen(text) + len(regexp_extract_all(text, '[\\\x08-\x0d]')), 2) FOR text IN [trade_name, email,
            about]
    ])
)::BIGINT AS line_bytes
FROM merchants
