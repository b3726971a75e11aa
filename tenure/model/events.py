"""The six event schemas, the plan catalogue and the Kafka topic definitions."""

from decimal import Decimal

from tenure.model.fields import DerivedDefault, Field, FieldKind
from tenure.model.lifecycle import (
    CANCELLATION,
    EVENT_TYPES,
    EXPIRY,
    EXTENSION,
    NEW_SUBSCRIPTION,
    REFUND,
    RENEWAL,
)

# Monthly list prices in USD, from the lowest tier to the highest.
LIST_PRICES = {
    "basic": Decimal("4.99"),
    "premium": Decimal("9.99"),
    "enterprise": Decimal("29.99"),
}
PLANS = tuple(LIST_PRICES)

# Allowed values for the purchase channel and reason fields.
SOURCES = ("web", "mobile", "cs_portal", "partner")
REASONS = {
    CANCELLATION: (
        "user_requested",
        "payment_failure",
        "cs_initiated",
        "fraud",
        "duplicate",
        "other",
    ),
    REFUND: (
        "cancellation",
        "billing_error",
        "duplicate_charge",
        "cs_goodwill",
        "chargeback",
        "other",
    ),
    EXTENSION: (
        "goodwill",
        "service_outage",
        "promo_code",
        "payment_grace",
        "cs_reinstatement",
        "other",
    ),
}

# Expected percentage of traffic per event type.
EXPECTED_EVENT_MIX = {
    RENEWAL: 40,
    NEW_SUBSCRIPTION: 25,
    EXPIRY: 15,
    CANCELLATION: 10,
    REFUND: 7,
    EXTENSION: 3,
}

ENVELOPE_FIELDS = (
    Field("event_id", default=DerivedDefault.FRESH_ID),
    Field("event_type", choices=EVENT_TYPES, default=DerivedDefault.TOPIC_TYPE),
    Field("event_version", default="1.0"),
    Field("occurred_at", FieldKind.TIME, default=DerivedDefault.NOW),
    Field("subscription_id", FieldKind.UUID),
    Field("customer_id", FieldKind.UUID),
    Field("idempotency_key", default=DerivedDefault.DAY_KEY),
)

PAYLOAD_FIELDS = {
    NEW_SUBSCRIPTION: (
        Field("plan", choices=PLANS),
        Field("amount_usd", FieldKind.AMOUNT),
        Field("expires_at", FieldKind.TIME),
        Field("auto_renew", FieldKind.FLAG, default=True),
        Field("source", choices=SOURCES, default="web"),
    ),
    RENEWAL: (
        Field("plan", choices=PLANS),
        Field("amount_usd", FieldKind.AMOUNT),
        Field("previous_expiry", FieldKind.TIME),
        Field("new_expiry", FieldKind.TIME),
        Field("renewal_attempt", FieldKind.COUNT, default=1),
    ),
    CANCELLATION: (
        Field("reason", choices=REASONS[CANCELLATION]),
        Field("cancelled_by"),
        Field("effective_date", FieldKind.TIME),
        Field("refund_eligible", FieldKind.FLAG, default=False),
    ),
    REFUND: (
        Field("transaction_id"),
        Field("refund_amount", FieldKind.AMOUNT),
        Field("original_amount", FieldKind.AMOUNT),
        Field("reason", choices=REASONS[REFUND]),
        Field("initiated_by"),
    ),
    EXPIRY: (
        Field("plan", choices=PLANS),
        Field("expired_at", FieldKind.TIME),
        Field("auto_renew", FieldKind.FLAG),
    ),
    EXTENSION: (
        Field("extended_by_days", FieldKind.COUNT),
        Field("previous_expiry", FieldKind.TIME),
        Field("new_expiry", FieldKind.TIME),
        Field("reason", choices=REASONS[EXTENSION]),
        Field("extended_by"),
    ),
}

# Columns of the wide event table. A field has the same kind in every event type that uses it.
EVENT_FIELD_KINDS = {
    field.name: field.kind
    for fields in (ENVELOPE_FIELDS, *PAYLOAD_FIELDS.values())
    for field in fields
}
EVENT_COLUMNS = tuple(EVENT_FIELD_KINDS)
ENVELOPE_COLUMNS = tuple(field.name for field in ENVELOPE_FIELDS)

TOPIC_PREFIX = "sub."
DEAD_LETTER_SUFFIX = ".dlq"
EVENT_TOPICS = tuple(TOPIC_PREFIX + event_type for event_type in EVENT_TYPES)
AUDIT_TOPIC = "sub.audit_log"
ALL_TOPICS = (
    *EVENT_TOPICS,
    *(topic + DEAD_LETTER_SUFFIX for topic in EVENT_TOPICS),
    AUDIT_TOPIC,
)
PARTITIONS_PER_TOPIC = 3
RETENTION_HOURS = 168


def get_payload_definitions(name: str) -> dict[str, Field]:
    """Return the definitions of the payload field `name`, keyed by event type."""
    return {
        event_type: field
        for event_type, fields in PAYLOAD_FIELDS.items()
        for field in fields
        if field.name == name
    }
