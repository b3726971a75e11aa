SELECT charge_id, lag(charge_id) OVER alike AS repeats_charge_id, subscription_id, amount_usd, charged_at,
       count(*) OVER same_month >= 10 AS is_pooled
FROM (SELECT DISTINCT * FROM billing_charges WHERE succeeded)
WINDOW alike AS (
    PARTITION BY subscription_id, customer_id, charge_kind, plan, amount_usd, term_days, payment_method
    ORDER BY charged_at, charge_id
), same_month AS (PARTITION BY subscription_id, date_trunc('month', charged_at AT TIME ZONE 'UTC'))
QUALIFY charged_at <= lag(charged_at) OVER alike + INTERVAL 60 MINUTES
