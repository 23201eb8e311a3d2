SELECT batch_id, count(*) AS line_count, count(error) AS bad_lines,
    min(line_id) FILTER (error IS NOT NULL) AS first_bad_line, bad_lines = 0 AS committed,
    if(bad_lines = 0, line_count, 0) AS rows_loaded
FROM {{load_copy_text}} JOIN (SELECT DISTINCT line_id, batch_id FROM copy_lines) USING (line_id)
GROUP BY batch_id
