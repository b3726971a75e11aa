SELECT s.id, c.email, c.name, s.plan, s.status, s.expires_at, s.amount_usd,
       (SELECT count(*) FROM lifecycle_events e WHERE e.subscription_id = s.id) AS event_count,
       (SELECT max(e.created_at) FROM lifecycle_events e WHERE e.subscription_id = s.id) AS last_event_at
FROM subscriptions s
JOIN customers c ON s.customer_id = c.id
