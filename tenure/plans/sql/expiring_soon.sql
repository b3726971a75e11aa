SELECT id, customer_id, plan, expires_at, amount_usd, auto_renew,
       CAST(CAST(expires_at AT TIME ZONE 'UTC' AS DATE) - DATE '2025-01-01' AS INTEGER) AS days_until_expiry
FROM subscriptions
WHERE status = 'active'
  AND expires_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND expires_at <= TIMESTAMPTZ '2025-01-08 00:00:00+00'
