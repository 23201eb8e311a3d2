SELECT merchant_id, agreement_no, rate, CASE
        WHEN rate IS NULL THEN 'null'
        WHEN NOT regexp_full_match(rate, '-?\d+(\.\d+)?') THEN 'malformed'
        WHEN length(ltrim(split_part(rate, '.', 1), '-0')) > 20 THEN 'too_large'
        WHEN length(rtrim(split_part(rate, '.', 2), '0')) > 18 THEN 'too_precise'
        ELSE 'exact'
    END AS verdict,
    if(verdict = 'exact', rate, NULL)::DECIMAL(38, 18) AS narrow_rate
FROM agreements
