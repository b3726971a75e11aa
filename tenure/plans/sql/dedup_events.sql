WITH events AS (
    SELECT DISTINCT event_id, event_type, subscription_id, occurred_at,
           coalesce(
               idempotency_key,
               sha256(concat_ws('|', subscription_id, event_type, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)))
           ) AS key,
           list_position(
               ['new_subscription', 'renewal', 'cancellation', 'refund', 'expiry', 'extension'], event_type
           ) AS type_rank
    FROM outbox_events
)
SELECT key AS idempotency_key, event_id, event_type, subscription_id, occurred_at,
       count(*) OVER (PARTITION BY key) AS event_count
FROM events
QUALIFY row_number() OVER (PARTITION BY key ORDER BY occurred_at, type_rank NULLS LAST, event_id) = 1
