"""Schema of the structured logs written by the producer and the consumer."""

from tenure.model.fields import Field, FieldKind

CONSUMER = "consumer"

# The `msg` values that monitoring relies on.
RECEIVED = "kafka message received"
PROCESSED = "kafka message processed"
FAILED = "kafka message failed"
SKIPPED = "duplicate event skipped"
DEAD_LETTERED = "routing message to DLQ"
DELIVERY_CONFIRMED = "Kafka delivery confirmed"
DELIVERY_FAILED = "Kafka delivery failed"

# Map each terminal log message to its processing outcome.
OUTCOMES_BY_MESSAGE = {
    PROCESSED: "processed",
    FAILED: "failed",
    SKIPPED: "skipped",
    DEAD_LETTERED: "dead_letter",
}

ERROR_LEVELS = ("ERROR", "CRITICAL")

LOG_FIELDS = (
    Field("ts", FieldKind.TIME),
    Field("level"),
    Field("service"),
    Field("logger"),
    Field("msg"),
    Field("exc_info"),
    Field("kafka_topic"),
    Field("kafka_partition", FieldKind.INT),
    Field("kafka_offset", FieldKind.BIGINT),
    Field("event_type"),
    Field("event_id"),
    Field("subscription_id"),
    Field("duration_ms", FieldKind.NUMBER),
    Field("success", FieldKind.FLAG),
    Field("source_topic"),
    Field("dlq_topic"),
    Field("dlq_reason"),
    Field("retry_count", FieldKind.INT),
    Field("topic"),
    Field("partition", FieldKind.INT),
    Field("offset", FieldKind.BIGINT),
    Field("error"),
)

# Column aliases for delivery report fields, whose original names are SQL keywords or ambiguous.
DELIVERY_COLUMNS = {
    "topic": "delivery_topic",
    "partition": "delivery_partition",
    "offset": "delivery_offset",
}
