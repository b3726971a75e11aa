WITH events AS (
    SELECT DISTINCT event_id, idempotency_key AS supplied,
           sha256(concat_ws('|', subscription_id, event_type, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE))) AS day_key
    FROM outbox_events
)
SELECT event_id, day_key, coalesce(supplied, day_key) AS idempotency_key,
       CASE WHEN supplied IS NULL THEN 'stamped' WHEN supplied = day_key THEN 'standard' ELSE 'custom' END AS origin
FROM events
