WITH attempts AS (
    SELECT * FROM billing_charges WHERE charge_kind = 'renewal' AND charged_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
)
SELECT id AS subscription_id, customer_id, plan, auto_renew, expires_at AS expired_at,
       TIMESTAMPTZ '2025-01-15 00:00:00+00' AS occurred_at, sha256(id || '|expiry|2025-01-15') AS idempotency_key
FROM subscriptions
WHERE status IN ('active', 'pending_renewal')
  AND plan IN ('basic', 'premium', 'enterprise')
  AND expires_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
  AND (
      NOT auto_renew
      OR id IN (SELECT a.subscription_id FROM attempts a WHERE NOT succeeded AND attempt >= 3)
         AND id NOT IN (SELECT a.subscription_id FROM attempts a WHERE succeeded)
  )
