SELECT 'customers' AS table_name, id AS row_id, 'email_format' AS rule
FROM customers WHERE NOT regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+')
UNION ALL SELECT 'customers', id, 'country_code' FROM customers WHERE length(country) != 2
UNION ALL SELECT 'subscriptions', id, 'amount_positive' FROM subscriptions WHERE amount_usd <= 0
UNION ALL SELECT 'subscriptions', id, 'expiry_after_start' FROM subscriptions WHERE expires_at <= started_at
UNION ALL SELECT 'subscriptions', id, 'known_plan'
FROM subscriptions WHERE plan NOT IN ('basic', 'premium', 'enterprise')
UNION ALL SELECT 'subscriptions', id, 'cancelled_at_consistent'
FROM subscriptions WHERE (cancelled_at IS NULL) = (status = 'cancelled')
UNION ALL SELECT 'txn_ledger', id, 'refund_negative' FROM txn_ledger WHERE event_type = 'refund' AND amount_usd >= 0
UNION ALL SELECT 'txn_ledger', id, 'coordinates_complete'
FROM txn_ledger WHERE list_count([length(kafka_topic), kafka_partition, kafka_offset]) IN (1, 2)
