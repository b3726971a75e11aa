SELECT id, subscription_id, row_number() OVER history AS seq,
       event_type, previous_status, new_status, performed_by, created_at,
       lead(created_at) OVER history AS next_event_at
FROM lifecycle_events
WINDOW history AS (PARTITION BY subscription_id ORDER BY id)
