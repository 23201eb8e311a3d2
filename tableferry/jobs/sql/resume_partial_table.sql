SELECT *, false AS appended FROM target_payments
UNION ALL
SELECT * REPLACE (encode('\x' || hex(token)) AS token), true FROM {{source_side}} ANTI JOIN target_payments USING (id)
