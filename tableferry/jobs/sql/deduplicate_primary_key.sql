SELECT *, count(*) OVER (PARTITION BY merchant_id, agreement_no) - 1 AS dropped_rows
FROM agreements WHERE merchant_id IS NOT NULL AND agreement_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY merchant_id, agreement_no
    ORDER BY starts_on DESC NULLS LAST, fee DESC NULLS LAST, title DESC NULLS LAST, rate DESC NULLS LAST,
        terms DESC NULLS LAST, seal DESC NULLS LAST
) = 1
