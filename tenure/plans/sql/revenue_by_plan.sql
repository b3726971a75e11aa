SELECT plan, count(*) AS active_subscriptions, CAST(sum(amount_usd) AS DECIMAL(20, 2)) AS mrr_usd
FROM subscriptions
WHERE status = 'active'
GROUP BY plan
