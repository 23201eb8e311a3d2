-- Each distinct row of either side, with how often each side holds it.
SELECT * EXCLUDE (is_source), count(*) FILTER (is_source) AS in_source, count(*) FILTER (NOT is_source) AS in_target
FROM (
    SELECT *, true AS is_source FROM {{source_side}}
    UNION ALL SELECT * EXCLUDE (outcome), false FROM {{decoded_target}}
)
GROUP BY ALL
