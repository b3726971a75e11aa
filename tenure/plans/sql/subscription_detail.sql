SELECT s.*, c.email, c.name, c.country
FROM subscriptions s
JOIN customers c ON s.customer_id = c.id
WHERE s.id IN (SELECT subscription_id FROM cs_requests)
