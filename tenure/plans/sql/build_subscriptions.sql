WITH purchases AS (
    SELECT DISTINCT charge_id, charged_at, plan, term_days,
           coalesce(amount_usd, price) AS amount,
           coalesce(auto_renew, true) AS renews,
           coalesce(source, 'web') AS channel,
           regexp_replace(lower(subscription_id), '^urn:uuid:|[{}-]', '', 'g') AS subscription_hex,
           regexp_replace(lower(customer_id), '^urn:uuid:|[{}-]', '', 'g') AS customer_hex
    FROM billing_charges
    JOIN (VALUES ('basic', 4.99), ('premium', 9.99), ('enterprise', 29.99)) AS plans (plan, price) USING (plan)
    WHERE charge_kind = 'purchase' AND succeeded
)
SELECT charge_id,
       CAST(TRY_CAST(subscription_hex AS UUID) AS VARCHAR) AS subscription_id,
       CAST(TRY_CAST(customer_hex AS UUID) AS VARCHAR) AS customer_id,
       charged_at AS occurred_at, plan, CAST(amount AS DECIMAL(10, 2)) AS amount_usd,
       charged_at + to_hours(24 * term_days) AS expires_at, renews AS auto_renew, channel AS source,
       sha256(
           concat_ws('|', subscription_id, 'new_subscription', CAST(charged_at AT TIME ZONE 'UTC' AS DATE))
       ) AS idempotency_key
FROM purchases
WHERE regexp_full_match(subscription_hex, '[0-9a-f]{32}')
  AND regexp_full_match(customer_hex, '[0-9a-f]{32}')
  AND channel IN ('web', 'mobile', 'cs_portal', 'partner')
  AND amount > 0
  AND term_days > 0
