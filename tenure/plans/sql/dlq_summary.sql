SELECT source_topic,
       count(*) FILTER (resolved IS NOT TRUE) AS unresolved_count,
       count(*) FILTER (resolved) AS resolved_count,
       min(created_at) FILTER (resolved IS NOT TRUE) AS oldest_unresolved_at
FROM dlq_events
GROUP BY source_topic
