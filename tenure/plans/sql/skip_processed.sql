SELECT *
FROM (
    SELECT DISTINCT event_id, event_type, subscription_id,
           coalesce(
               idempotency_key,
               sha256(concat_ws('|', subscription_id, event_type, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)))
           ) AS idempotency_key
    FROM outbox_events
) e
WHERE NOT EXISTS (SELECT 1 FROM txn_ledger t WHERE t.idempotency_key = e.idempotency_key)
