SELECT payment_id, hold_time,
    CASE WHEN regexp_full_match(hold_time, '-?\d{2,3}:[0-5]\d:[0-5]\d') AND parts[1] <= 838
        THEN if(hold_time[1] = '-', -1, 1) * (parts[1] * 3600 + parts[2] * 60 + parts[3])
    END AS hold_seconds,
    CASE
        WHEN hold_seconds IS NULL THEN 'malformed'
        WHEN hold_seconds BETWEEN 0 AND 86400 THEN 'time_of_day'
        ELSE 'duration_only'
    END AS verdict
FROM (SELECT *, try_cast(string_split(ltrim(hold_time, '-'), ':') AS BIGINT[]) AS parts FROM payments)
WHERE hold_time IS NOT NULL
