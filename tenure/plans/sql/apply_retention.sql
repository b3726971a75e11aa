SELECT kafka_topic, kafka_partition, count(*) FILTER (recent) AS kept, count(*) FILTER (NOT recent) AS dropped,
       CAST(coalesce(sum(octet_length(record_value)) FILTER (recent), 0) AS BIGINT) AS kept_bytes,
       min(kafka_offset) FILTER (recent) AS first_offset
FROM (SELECT DISTINCT *, arrived_at >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AS recent FROM topic_records)
GROUP BY kafka_topic, kafka_partition
