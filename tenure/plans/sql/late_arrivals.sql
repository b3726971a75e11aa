WITH events AS (
    SELECT DISTINCT event_id, event_type, subscription_id, occurred_at, queued_at,
           epoch_us(queued_at) - epoch_us(occurred_at) AS delay
    FROM outbox_events
), decided AS (
    SELECT *, EXISTS (
        SELECT 1 FROM events other
        WHERE other.subscription_id = e.subscription_id
          AND other.queued_at < e.queued_at
          AND other.occurred_at > e.occurred_at
    ) AS overtaken
    FROM events e
)
SELECT CAST(queued_at AT TIME ZONE 'UTC' AS DATE) AS queued_day, event_type, count(*) AS event_count,
       count(*) FILTER (overtaken) AS out_of_order, count(*) FILTER (delay > 3600000000) AS over_one_hour,
       max(delay) AS max_delay_us
FROM decided
GROUP BY queued_day, event_type
