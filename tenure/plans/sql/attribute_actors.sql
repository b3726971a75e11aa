SELECT event_id, performed_by,
       CASE WHEN performed_by IN ('user', 'customer') THEN 'user'
            WHEN performed_by IN ('system', 'billing_system') THEN 'system'
            WHEN performed_by = 'cs_agent' OR starts_with(performed_by, 'cs_agent:') THEN 'cs_agent'
            ELSE 'other' END AS actor_kind,
       CASE WHEN starts_with(performed_by, 'cs_agent:') THEN nullif(substr(performed_by, 10), '') END AS agent_id
FROM (
    SELECT DISTINCT event_id, coalesce(cancelled_by, initiated_by, extended_by, 'system') AS performed_by
    FROM outbox_events
)
