WITH to_customers (table_name, row_id, missing_id) AS (
    SELECT 'subscriptions', id, customer_id FROM subscriptions
    UNION ALL SELECT 'txn_ledger', id, customer_id FROM txn_ledger
    UNION ALL SELECT 'lifecycle_events', CAST(id AS VARCHAR), customer_id FROM lifecycle_events
), to_subscriptions (table_name, row_id, missing_id) AS (
    SELECT 'txn_ledger', id, subscription_id FROM txn_ledger
    UNION ALL SELECT 'lifecycle_events', CAST(id AS VARCHAR), subscription_id FROM lifecycle_events
)
SELECT table_name, row_id, 'customer_id' AS column_name, missing_id
FROM to_customers
WHERE missing_id NOT IN (SELECT id FROM customers)
UNION ALL
SELECT table_name, row_id, 'subscription_id', missing_id
FROM to_subscriptions
WHERE missing_id NOT IN (SELECT id FROM subscriptions)
