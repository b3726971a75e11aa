WITH kept AS (
    SELECT charge_id, subscription_id, s.customer_id, charged_at, c.plan, term_days, s.expires_at,
           coalesce(c.amount_usd, price) AS amount, coalesce(attempt, 1) AS renewal_attempt,
           CAST(charged_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM billing_charges c
    JOIN subscriptions s ON s.id = c.subscription_id
    JOIN (VALUES ('basic', 4.99), ('premium', 9.99), ('enterprise', 29.99)) AS p (plan, price) ON p.plan = c.plan
    WHERE charge_kind = 'renewal' AND succeeded AND amount > 0 AND term_days > 0 AND renewal_attempt > 0
    QUALIFY row_number() OVER (PARTITION BY subscription_id, day ORDER BY charged_at, charge_id) = 1
)
SELECT charge_id, subscription_id, customer_id, charged_at AS occurred_at, plan,
       CAST(amount AS DECIMAL(10, 2)) AS amount_usd,
       expires_at + to_hours(24 * (days - term_days)) AS previous_expiry,
       expires_at + to_hours(24 * days) AS new_expiry,
       renewal_attempt, sha256(concat_ws('|', subscription_id, 'renewal', day)) AS idempotency_key
FROM (SELECT *, CAST(sum(term_days) OVER (PARTITION BY subscription_id ORDER BY day) AS BIGINT) AS days FROM kept)
