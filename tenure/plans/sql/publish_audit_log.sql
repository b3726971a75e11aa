SELECT id, 'sub.audit_log' AS kafka_topic, subscription_id AS record_key,
       event_type, previous_status, new_status, performed_by, notes, created_at
FROM lifecycle_events
