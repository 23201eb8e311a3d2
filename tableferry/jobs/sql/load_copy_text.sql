-- An escaped backslash is split off first, so that the character after it is never read as an escape.
WITH fields AS (
    SELECT line_id, [
        if(field = '\N', NULL, array_to_string([
            replace(replace(replace(replace(replace(replace(replace(piece,
                '\b', chr(8)), '\f', chr(12)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\v', chr(11)), '\', '')
            FOR piece IN string_split(field, '\\')
        ], '\'))
        FOR field IN string_split(line, chr(9))
    ] AS f
    FROM (SELECT DISTINCT line_id, line FROM copy_lines)
), judged AS (
    SELECT *, CASE
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '-?\d+') OR try_cast(f[1] AS BIGINT) IS NULL THEN 'merchant_id'
        WHEN NOT regexp_full_match(f[2], '-?\d+') OR try_cast(f[2] AS INT) IS NULL THEN 'agreement_no'
        WHEN NOT regexp_full_match(f[4], '-?\d{1,10}(\.\d{1,2})?') THEN 'fee'
        WHEN lower(f[6]) <> '-infinity'
            AND NOT (regexp_full_match(f[6], '\d{4}-\d\d-\d\d') AND f[6] >= '0001'
                AND try_cast(f[6] AS DATE) IS NOT NULL)
            THEN 'starts_on'
        WHEN NOT regexp_full_match(f[8], '\\x([0-9a-fA-F]{2})*') THEN 'seal'
    END AS error
    FROM fields
)
SELECT line_id, f[1]::BIGINT AS merchant_id, f[2]::INT AS agreement_no, f[3] AS title, f[4]::DECIMAL(12, 2) AS fee,
    f[5] AS rate, nullif(lower(f[6]), '-infinity')::DATE AS starts_on,
    if(error IS NULL, coalesce(lower(f[6]) = '-infinity', false), NULL) AS starts_on_zero,
    f[7] AS terms, unhex(f[8][3:]) AS seal, error
FROM (SELECT line_id, if(error IS NULL, f, NULL) AS f, error FROM judged)
