WITH attempts AS (
    SELECT * FROM billing_charges WHERE charge_kind = 'renewal' AND charged_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
), due AS (
    SELECT id AS subscription_id, customer_id, plan, amount_usd, expires_at,
           1 + (
               SELECT coalesce(max(attempt), 0) FROM attempts a
               WHERE a.subscription_id = s.id AND NOT succeeded AND attempt >= 1
           ) AS next_attempt
    FROM subscriptions s
    WHERE status IN ('active', 'pending_renewal')
      AND auto_renew
      AND expires_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
      AND id NOT IN (SELECT a.subscription_id FROM attempts a WHERE succeeded)
)
SELECT * FROM due WHERE next_attempt <= 3
