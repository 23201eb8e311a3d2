-- target_payments with its tokens decoded.
SELECT * REPLACE (if(outcome = 'decoded', unhex(ltrim(decode(token), '\x')), token) AS token)
FROM (
    SELECT *, CASE
        WHEN token IS NULL THEN 'null'
        WHEN regexp_full_match(hex(token), '(5C78|78)?((3[0-9]|[46][1-6]){2})*') THEN 'decoded'
        ELSE 'not_hex'
    END AS outcome
    FROM target_payments
)
