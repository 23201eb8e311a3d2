SELECT db_name, table_name, stage, status, run_id, logged_at,
    count(*) FILTER (status = 'started') OVER step AS attempts,
    count(*) FILTER (status = 'failed') OVER step AS failures
FROM (SELECT DISTINCT * FROM run_ledger)
WINDOW step AS (PARTITION BY db_name, table_name, stage)
QUALIFY row_number() OVER (PARTITION BY db_name, table_name, stage ORDER BY logged_at DESC, entry_id DESC) = 1
