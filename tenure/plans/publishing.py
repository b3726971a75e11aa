"""Jobs that publish outbox, billing and customer service events to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenure.functions.business import event_topic
from tenure.functions.utc import TimestampLike
from tenure.model.tables import (
    CHARGES,
    LEDGER,
    OUTBOX,
    SERVICE_REQUESTS,
    SUBSCRIPTIONS,
    AUDIT_TRAIL,
)
from tenure.operators import billing, publishing, service_requests
from tenure.operators.messages import is_valid
from tenure.plans.dates import SWEEP_DAY
from tenure.sources.exports import read_feed, read_table
from tenure.sources.scratch import materialize
from tenure.sources.store import Store
from tenure.sources.topics import TOPIC_LOG


def publish_events(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    event_type: str | None = None,
) -> DataFrame:
    """Validate outbox events, optionally filtered by `event_type`, and publish each to the topic for its type."""
    events = read_feed(spark, data_dir, OUTBOX)
    if event_type is not None:
        events = events.filter(col("event_type") == event_type)
    store = Store(spark, store_dir, data_dir)
    publishing.publish_events(store, events, OUTBOX.name, sent_at="queued_at")
    event_keys = events.select(
        event_topic().alias("kafka_topic"), col("event_id").alias("message_id")
    )
    return (
        store.read(TOPIC_LOG)
        .join(event_keys, list(TOPIC_LOG.key), "left_semi")
        .selectExpr(
            "message_id AS event_id",
            "kafka_topic",
            "string(record_key) AS record_key",
            "get_json_object(string(record_value), '$.idempotency_key') AS idempotency_key",
            "string(record_value) AS record_value",
        )
    )


def publish_audit_log(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish the audit trail to the audit topic, keyed by subscription."""
    store = Store(spark, store_dir, data_dir)
    publishing.publish_audit_log(store, store.read(AUDIT_TRAIL))
    return publishing.read_audit_log(store.read(TOPIC_LOG)).selectExpr(
        "id",
        "kafka_topic",
        "string(record_key) AS record_key",
        "event_type",
        "previous_status",
        "new_status",
        "performed_by",
        "notes",
        "created_at",
    )


def build_subscriptions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build and publish new-subscription events from successful purchases."""
    store = Store(spark, store_dir, data_dir)
    events = billing.purchase_events(read_feed(spark, data_dir, CHARGES))
    published = _publish(store, events, CHARGES.name, "charge_id").filter(is_valid())
    return published.select(
        "charge_id",
        "subscription_id",
        "customer_id",
        "occurred_at",
        "plan",
        "amount_usd",
        "expires_at",
        "auto_renew",
        "source",
        "idempotency_key",
    )


def build_renewals(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build and publish events for successful renewal charges, starting each term at the previous expiry."""
    store = Store(spark, store_dir, data_dir)
    events = billing.renewal_events(
        read_feed(spark, data_dir, CHARGES), store.read(SUBSCRIPTIONS)
    )
    published = _publish(store, events, CHARGES.name, "charge_id").filter(is_valid())
    return published.select(
        "charge_id",
        "subscription_id",
        "customer_id",
        "occurred_at",
        "plan",
        "amount_usd",
        "previous_expiry",
        "new_expiry",
        "renewal_attempt",
        "idempotency_key",
    )


def expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: TimestampLike = SWEEP_DAY,
) -> DataFrame:
    """Publish an expiry event for each due subscription with auto-renew disabled or retries exhausted."""
    store = Store(spark, store_dir, data_dir)
    events = billing.expiry_events(
        store.read(SUBSCRIPTIONS), read_table(spark, data_dir, CHARGES), as_of
    )
    published = _publish(store, events, SUBSCRIPTIONS.name, "subscription_id").filter(
        is_valid()
    )
    return published.select(
        "subscription_id",
        "customer_id",
        "plan",
        "auto_renew",
        "expired_at",
        "occurred_at",
        "idempotency_key",
    )


def schedule_renewals(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: TimestampLike = SWEEP_DAY,
) -> DataFrame:
    """Queue the next renewal attempt for each due subscription with auto-renew enabled."""
    store = Store(spark, store_dir, data_dir)
    charges = read_table(spark, data_dir, CHARGES)
    attempts = materialize(
        billing.next_attempts(store.read(SUBSCRIPTIONS), charges, as_of)
    )
    with store.commit() as commit:
        commit.append_new(billing.RENEWAL_QUEUE, attempts)
    return attempts


def build_cancellations(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Authorise customer service cancellation requests and publish them as cancellation events."""
    store = Store(spark, store_dir, data_dir)
    requests = read_feed(spark, data_dir, SERVICE_REQUESTS)
    events = _publish_requests(
        store, service_requests.cancellation_events(requests, store.read(SUBSCRIPTIONS))
    )
    return service_requests.receipts(
        events,
        "subscription_id",
        "customer_id",
        "reason",
        "cancelled_by",
        "effective_date",
        "refund_eligible",
        "idempotency_key",
    )


def prorate_refunds(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Authorise refund requests, prorate them against the original charge and publish them as refund events."""
    store = Store(spark, store_dir, data_dir)
    requests = read_feed(spark, data_dir, SERVICE_REQUESTS)
    events = _publish_requests(
        store, service_requests.refund_events(requests, store.read(LEDGER))
    )
    return service_requests.receipts(
        events,
        "subscription_id",
        "customer_id",
        "transaction_id",
        "original_amount",
        "refund_amount",
        "reason",
        "initiated_by",
        "occurred_at",
        "idempotency_key",
    )


def build_extensions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Authorise extension requests and publish them as events with the previous and new expiry."""
    store = Store(spark, store_dir, data_dir)
    requests = read_feed(spark, data_dir, SERVICE_REQUESTS)
    events = _publish_requests(
        store, service_requests.extension_events(requests, store.read(SUBSCRIPTIONS))
    )
    return service_requests.receipts(
        events,
        "subscription_id",
        "reason",
        "extended_by_days",
        "previous_expiry",
        "new_expiry",
        "extended_by",
        "occurred_at",
        "idempotency_key",
    )


def _publish(
    store: Store, events: DataFrame, origin: str, source_id_column: str
) -> DataFrame:
    """Publish and return the events, materializing them first to avoid recomputation."""
    materialized_events = materialize(events)
    publishing.publish_events(store, materialized_events, origin, source_id_column)
    return materialized_events


def _publish_requests(store: Store, events: DataFrame) -> DataFrame:
    return _publish(store, events, SERVICE_REQUESTS.name, "request_id")
