WITH decided AS (
    SELECT DISTINCT r.*, s.expires_at, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN (agent_role IN ('agent', 'admin')) IS NOT TRUE THEN 'forbidden'
                WHEN s.id IS NULL THEN 'not_found'
                WHEN (extend_days > 0 AND reason IN (
                    'goodwill', 'service_outage', 'promo_code', 'payment_grace', 'cs_reinstatement', 'other'
                )) IS NOT TRUE THEN 'invalid' END AS refusal
    FROM cs_requests r
    LEFT JOIN subscriptions s ON s.id = r.subscription_id
    WHERE request_kind = 'extend'
), firsts AS (
    SELECT *
    FROM decided
    WHERE refusal IS NULL
    QUALIFY row_number() OVER (PARTITION BY subscription_id, day ORDER BY requested_at, request_id) = 1
), published AS (
    SELECT request_id, subscription_id, reason, extend_days AS extended_by_days,
           expires_at + to_hours(24 * (days - extend_days)) AS previous_expiry,
           expires_at + to_hours(24 * days) AS new_expiry,
           'cs_agent:' || agent_id AS extended_by, requested_at AS occurred_at,
           sha256(concat_ws('|', subscription_id, 'extension', day)) AS idempotency_key
    FROM (
        SELECT *, CAST(sum(extend_days) OVER (PARTITION BY subscription_id ORDER BY day) AS BIGINT) AS days
        FROM firsts
    )
)
SELECT j.request_id,
       coalesce(refusal, CASE WHEN p.request_id IS NULL THEN 'repeat' ELSE 'published' END) AS outcome,
       p.* EXCLUDE (request_id)
FROM decided j
LEFT JOIN published p ON p.request_id = j.request_id
