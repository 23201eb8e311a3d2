WITH tallies AS {{row_tallies}}, differing AS (
    SELECT id, sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows
    FROM tallies GROUP BY id HAVING bool_or(in_source <> in_target)
), changes AS (
    SELECT id, list(name) AS names
    FROM (
        UNPIVOT (SELECT id, count(DISTINCT [COLUMNS(* EXCLUDE (id, in_source, in_target))]) FROM tallies GROUP BY id)
        ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE versions
    )
    WHERE versions > 1 GROUP BY id
), judged AS (
    SELECT *, CASE
        WHEN target_rows = 0 THEN 'missing'
        WHEN source_rows = 0 THEN 'extra'
        WHEN source_rows + target_rows = 2 THEN 'changed'
        ELSE 'repeated'
    END AS verdict
    FROM differing LEFT JOIN changes USING (id)
)
SELECT id, verdict, source_rows, target_rows, [
    name FOR name IN ['seller_id', 'deal_no', 'referred_by', 'gross', 'currency_code', 'paid_by', 'exchange_rate',
        'trace_ref', 'flag_bits', 'paid_time', 'held_for', 'token', 'details', 'meta']
    IF verdict = 'changed' AND list_contains(names, name)
] AS changed_columns
FROM judged
