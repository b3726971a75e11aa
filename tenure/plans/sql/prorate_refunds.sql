WITH priced AS (
    SELECT DISTINCT request_id, agent_id, agent_role, transaction_id, reason, requested_at,
           t.subscription_id, t.customer_id, t.amount_usd AS original_amount,
           CAST(t.amount_usd * 100 AS BIGINT) * CAST(refund_fraction * 100 AS BIGINT) AS hundredths_of_cents
    FROM cs_requests r
    LEFT JOIN txn_ledger t
        ON t.id = r.transaction_id
       AND t.event_type IN ('new_subscription', 'renewal') AND t.status = 'success' AND t.amount_usd > 0
    WHERE request_kind = 'refund'
), decided AS (
    -- Half-even: a remainder of exactly 50 rounds up only from an odd number of cents.
    SELECT *, (hundredths_of_cents + 49 + hundredths_of_cents // 100 % 2) // 100 * 0.01 AS refund,
           CASE WHEN agent_role IS DISTINCT FROM 'admin' THEN 'forbidden'
                WHEN original_amount IS NULL THEN 'not_found'
                WHEN reason IN (
                    'cancellation', 'billing_error', 'duplicate_charge', 'cs_goodwill', 'chargeback', 'other'
                ) AND refund BETWEEN 0.01 AND original_amount THEN 'published'
                ELSE 'invalid' END AS outcome
    FROM priced
), published AS (
    SELECT request_id, subscription_id, customer_id, transaction_id, original_amount,
           CAST(refund AS DECIMAL(10, 2)) AS refund_amount, reason, 'cs_agent:' || agent_id AS initiated_by,
           requested_at AS occurred_at,
           sha256(
               concat_ws('|', subscription_id, 'refund', CAST(requested_at AT TIME ZONE 'UTC' AS DATE))
           ) AS idempotency_key
    FROM decided
    WHERE outcome = 'published'
)
SELECT * FROM (SELECT request_id, outcome FROM decided) LEFT JOIN published USING (request_id)
