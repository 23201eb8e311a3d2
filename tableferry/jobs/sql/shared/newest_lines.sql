-- The newest good line of each agreement.
SELECT * EXCLUDE (line_id, sent_at, error), line_id, sent_at,
    count(*) OVER (PARTITION BY merchant_id, agreement_no) AS versions
FROM {{load_copy_text}} JOIN (SELECT DISTINCT line_id, sent_at FROM copy_lines) USING (line_id)
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id, agreement_no ORDER BY sent_at DESC, line_id DESC) = 1
