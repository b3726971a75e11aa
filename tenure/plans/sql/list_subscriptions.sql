SELECT id, place // 50 + 1 AS page_no, CAST(place % 50 + 1 AS INTEGER) AS row_no,
       customer_id, plan, expires_at, amount_usd
FROM (
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS place
    FROM subscriptions
    WHERE status = 'active'
      AND plan IN ('premium', 'enterprise')
      AND expires_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND expires_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
