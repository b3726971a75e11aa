WITH decided AS (
    SELECT DISTINCT r.*, s.customer_id,
           '(urn:uuid:)?([0-9a-fA-F]{32}|\{(urn:uuid:)?[0-9a-fA-F]{32}\})' AS any_uuid,
           CASE WHEN (agent_role IN ('agent', 'admin')) IS NOT TRUE THEN 'forbidden'
                WHEN s.id IS NULL THEN 'not_found'
                WHEN reason IN ('user_requested', 'payment_failure', 'cs_initiated', 'fraud', 'duplicate', 'other')
                    AND regexp_full_match(replace(s.id, '-', ''), any_uuid)
                    AND regexp_full_match(replace(s.customer_id, '-', ''), any_uuid)
                    THEN 'published'
                ELSE 'invalid' END AS outcome
    FROM cs_requests r
    LEFT JOIN subscriptions s ON s.id = r.subscription_id
    WHERE request_kind = 'cancel'
), published AS (
    SELECT request_id, subscription_id, customer_id, reason, 'cs_agent:' || agent_id AS cancelled_by,
           requested_at AS effective_date, coalesce(refund_eligible, false) AS refund_eligible,
           sha256(
               concat_ws('|', subscription_id, 'cancellation', CAST(requested_at AT TIME ZONE 'UTC' AS DATE))
           ) AS idempotency_key
    FROM decided
    WHERE outcome = 'published'
)
SELECT * FROM (SELECT request_id, outcome FROM decided) LEFT JOIN published USING (request_id)
