SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, arrived_at,
       lower(hex(record_key)) AS key_hex, sha256(record_value) AS value_sha256
FROM topic_records
LEFT JOIN (SELECT kafka_topic, kafka_partition, max(kafka_offset) AS booked FROM txn_ledger GROUP BY ALL)
    USING (kafka_topic, kafka_partition)
LEFT JOIN (
    SELECT kafka_topic, kafka_partition, min(kafka_offset) AS too_new
    FROM topic_records
    WHERE arrived_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
    GROUP BY ALL
) USING (kafka_topic, kafka_partition)
WHERE kafka_topic IN ('sub.renewal', 'sub.refund')
  AND (booked IS NULL OR kafka_offset > booked)
  AND (too_new IS NULL OR kafka_offset < too_new)
