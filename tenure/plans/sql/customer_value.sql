WITH held AS (
    SELECT customer_id, count(*) AS all_count, count(*) FILTER (status = 'active') AS active,
           sum(amount_usd) FILTER (status = 'active') AS mrr
    FROM subscriptions
    GROUP BY customer_id
), paid AS (
    SELECT customer_id, max(processed_at) AS last_activity_at,
           sum(amount_usd) FILTER (event_type IN ('new_subscription', 'renewal')) AS charged,
           sum(abs(amount_usd)) FILTER (event_type = 'refund') AS refunded
    FROM txn_ledger
    WHERE status IN ('success', 'refunded')
    GROUP BY customer_id
)
SELECT c.id AS customer_id, country,
       coalesce(all_count, 0) AS subscription_count, coalesce(active, 0) AS active_count,
       CAST(coalesce(mrr, 0) AS DECIMAL(20, 2)) AS mrr_usd,
       CAST(coalesce(charged, 0) AS DECIMAL(20, 2)) AS charged_usd,
       CAST(coalesce(refunded, 0) AS DECIMAL(20, 2)) AS refunded_usd,
       CAST(coalesce(charged, 0) - coalesce(refunded, 0) AS DECIMAL(20, 2)) AS net_usd,
       last_activity_at
FROM customers c
LEFT JOIN held ON held.customer_id = c.id
LEFT JOIN paid ON paid.customer_id = c.id
