WITH steps AS (
    SELECT id, subscription_id, previous_status, coalesce(new_status, previous_status) AS result,
           lag(coalesce(new_status, previous_status)) OVER (PARTITION BY subscription_id ORDER BY id) AS result_before,
           CASE WHEN event_type = 'new_subscription' AND previous_status IS NULL THEN 'active'
                WHEN event_type = 'renewal' AND previous_status IN ('active', 'pending_renewal', 'expired')
                    THEN 'active'
                WHEN event_type = 'cancellation' AND previous_status IN ('active', 'pending_renewal', 'suspended')
                    THEN 'cancelled'
                WHEN event_type = 'refund' AND previous_status IN ('active', 'expired', 'cancelled')
                    THEN previous_status
                WHEN event_type = 'expiry' AND previous_status IN ('active', 'pending_renewal') THEN 'expired'
                WHEN event_type = 'extension'
                    AND previous_status IN ('active', 'expired', 'cancelled', 'pending_renewal', 'suspended')
                    THEN 'active'
           END AS expected
    FROM lifecycle_events
)
SELECT id, 'gap' AS rule, subscription_id FROM steps WHERE previous_status IS DISTINCT FROM result_before
UNION ALL SELECT id, 'illegal', subscription_id FROM steps WHERE expected IS NULL
UNION ALL SELECT id, 'wrong_result', subscription_id
FROM steps WHERE expected IS NOT NULL AND expected IS DISTINCT FROM result
