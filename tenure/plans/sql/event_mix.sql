WITH counts AS (
    SELECT event_type, coalesce(events, 0) AS event_count, coalesce(share, 0) AS expected_pct
    FROM (SELECT event_type, count(DISTINCT event_id) AS events FROM outbox_events GROUP BY event_type)
    FULL JOIN (
        VALUES ('renewal', 40), ('new_subscription', 25), ('expiry', 15),
               ('cancellation', 10), ('refund', 7), ('extension', 3)
    ) AS expected (event_type, share) USING (event_type)
)
SELECT event_type, event_count,
       coalesce(100 * event_count / nullif(sum(event_count) OVER (), 0), 0) AS observed_pct,
       expected_pct, observed_pct / nullif(expected_pct, 0) AS ratio
FROM counts
