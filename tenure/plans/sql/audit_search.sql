SELECT id, substr(performed_by, 10) AS agent_id,
       row_number() OVER (PARTITION BY performed_by ORDER BY created_at DESC, id DESC) AS hit_no,
       subscription_id, event_type, previous_status, new_status, notes, created_at
FROM lifecycle_events
WHERE starts_with(performed_by, 'cs_agent:')
  AND length(performed_by) > 9
  AND created_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
