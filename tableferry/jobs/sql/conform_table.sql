WITH cleaned AS (
    SELECT merchant_id, agreement_no, fee, seal, replace(COLUMNS('^(title|rate|starts_on|terms)$'), chr(0), '')
    FROM agreements
), kept AS (
    SELECT *, try_cast(agreement_no AS SMALLINT) AS deal_no, if(length(title) <= 80, title, NULL) AS short_title,
        try_cast(fee AS DECIMAL(8, 2)) AS small_fee,
        if(regexp_full_match(starts_on, '\d{4}-\d\d-\d\d') AND starts_on >= '0001', try_cast(starts_on AS DATE), NULL)
            AS real_date,
        coalesce(starts_on IN ('0000-00-00', '0000-00-00 00:00:00'), false) AS starts_on_zero
    FROM cleaned
)
SELECT merchant_id, deal_no, short_title AS title, small_fee AS fee, rate, real_date AS starts_on, starts_on_zero,
    terms AS wording, seal,
    if(agreement_no IS NOT NULL AND deal_no IS NULL, ['deal_no'], [])
        || if(kept.title IS NOT NULL AND short_title IS NULL, ['title'], [])
        || if(kept.fee IS NOT NULL AND small_fee IS NULL, ['fee'], [])
        || if(kept.starts_on IS NOT NULL AND real_date IS NULL
            AND NOT starts_on_zero, ['starts_on'], []) AS failed_columns
FROM kept
