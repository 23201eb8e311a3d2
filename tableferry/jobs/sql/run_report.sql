WITH entries AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, db_name, stage, table_name ORDER BY logged_at DESC, entry_id DESC) = 1
            AS closing
    FROM run_ledger
), runs AS (
    SELECT run_id, db_name,
        count(*) FILTER (closing AND status = 'done') AS steps_done,
        count(*) FILTER (closing AND status = 'failed') AS steps_failed,
        count(*) FILTER (closing) - steps_done - steps_failed AS steps_open,
        count(*) FILTER (closing AND status = 'done' AND stage = 'load') AS tables_loaded,
        coalesce(sum(rows_loaded) FILTER (closing AND status = 'done' AND stage = 'load'), 0)::BIGINT AS total_rows,
        min(logged_at) AS started_at, max(logged_at) AS ended_at,
        (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS elapsed
    FROM entries GROUP BY run_id, db_name
)
SELECT * EXCLUDE (elapsed), printf('%02d:%02d:%02d', elapsed // 3600, elapsed // 60 % 60, elapsed % 60) AS total_time
FROM runs
