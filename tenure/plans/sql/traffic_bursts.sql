WITH minutes AS (
    SELECT kafka_topic, CAST(floor(epoch(arrived_at) / 60) AS BIGINT) AS minute, count(*) AS records
    FROM (SELECT DISTINCT * FROM topic_records)
    WHERE regexp_full_match(kafka_topic, 'sub\.(new_subscription|renewal|cancellation|refund|expiry|extension)')
    GROUP BY ALL
), hot AS (
    SELECT *
    FROM minutes
    QUALIFY records >= 2 AND records * 1440 > 20 * coalesce(
        sum(records) OVER (PARTITION BY kafka_topic ORDER BY minute RANGE BETWEEN 1440 PRECEDING AND 1 PRECEDING), 0)
)
SELECT kafka_topic, to_timestamp(min(minute) * 60) AS burst_start, CAST(count(*) AS INTEGER) AS burst_minutes,
       CAST(sum(records) AS BIGINT) AS records, max(records) AS peak_per_minute
FROM (SELECT *, minute - row_number() OVER (PARTITION BY kafka_topic ORDER BY minute) AS burst FROM hot)
GROUP BY kafka_topic, burst
