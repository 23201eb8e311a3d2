WITH winners AS {{newest_lines}}
SELECT *, 'kept' AS outcome, NULL::BIGINT AS line_id FROM agreements ANTI JOIN winners USING (merchant_id, agreement_no)
UNION ALL
SELECT merchant_id, agreement_no, title, fee, rate, if(starts_on_zero, '0000-00-00', starts_on::VARCHAR), terms, seal,
    if(EXISTS (FROM agreements a WHERE a.merchant_id = w.merchant_id AND a.agreement_no = w.agreement_no), 'updated',
        'inserted'),
    line_id
FROM winners w
