WITH settled AS (
    SELECT CAST(date_trunc('month', processed_at AT TIME ZONE 'UTC') AS DATE) AS month_start,
           coalesce(s.plan, 'unknown') AS plan, t.customer_id, t.amount_usd
    FROM txn_ledger t
    LEFT JOIN subscriptions s ON s.id = t.subscription_id
    WHERE t.status IN ('success', 'refunded') AND t.amount_usd IS NOT NULL
)
SELECT CASE grouping(month_start, plan) WHEN 0 THEN 'plan' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
       month_start, plan, count(*) AS txn_count,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(20, 2)) AS net_usd,
       count(DISTINCT customer_id) AS customer_count
FROM settled
GROUP BY ROLLUP (month_start, plan)
