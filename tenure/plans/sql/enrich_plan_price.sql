SELECT id, plan, amount_usd, tier,
       CAST(price AS DECIMAL(10, 2)) AS list_price_usd,
       CAST(price - amount_usd AS DECIMAL(20, 2)) AS discount_usd
FROM subscriptions
LEFT JOIN (VALUES ('basic', 0, 4.99), ('premium', 1, 9.99), ('enterprise', 2, 29.99)) AS plans (plan, tier, price)
    USING (plan)
