SELECT left(address, 32) AS email_prefix, count(*) AS row_count, count(DISTINCT address) AS distinct_emails,
    min(merchant_id) AS first_merchant_id, row_count = distinct_emails AS prefix_only
FROM (SELECT merchant_id, replace(email, chr(0), '') AS address FROM merchants WHERE email IS NOT NULL)
GROUP BY 1 HAVING count(*) > 1
