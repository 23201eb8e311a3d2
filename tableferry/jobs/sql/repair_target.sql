SELECT s.*,
    CASE WHEN verdict IS NULL THEN 'kept' WHEN verdict = 'missing' THEN 'inserted' ELSE 'replaced' END AS outcome
FROM {{source_side}} s LEFT JOIN {{reconcile_rows}} USING (id)
