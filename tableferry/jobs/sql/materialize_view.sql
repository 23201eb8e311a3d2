SELECT merchant_id, currency, trade_name, sum(amount)::DECIMAL(24, 2) AS total
FROM merchants JOIN payments USING (merchant_id) WHERE status = 'active' GROUP BY ALL
