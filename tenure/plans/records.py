"""Jobs that decode, validate and filter records from the raw event log and the outbox."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tenure.functions.business import lower_hex
from tenure.functions.utc import TimestampLike
from tenure.model.events import RETENTION_HOURS
from tenure.model.tables import KAFKA_POSITION_COLUMNS, LEDGER, OUTBOX, TOPIC_RECORDS
from tenure.operators import event_log, idempotency, inspection, intake
from tenure.operators.messages import filter_event_topics
from tenure.plans.dates import END_OF_QUARTER
from tenure.sources.exports import read_feed, read_table
from tenure.sources.store import Store
from tenure.sources.topics import Offsets


def decode_events(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Decode all six topics into one wide, typed table of valid events, storing invalid records separately."""
    store = Store(spark, store_dir, data_dir)
    with store.commit() as commit:
        intake.split_by_validity(commit, read_table(spark, data_dir, TOPIC_RECORDS))
    return intake.valid_events(store.snapshot()).drop("arrived_at")


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable records and all validation errors in the seven envelope fields."""
    return inspection.envelope_errors(_event_records(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors in the payload fields specific to each event type."""
    return inspection.payload_errors(_event_records(spark, data_dir))


def peek_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse only the envelope of each record and determine its expected topics."""
    return inspection.peek_envelope(read_table(spark, data_dir, TOPIC_RECORDS))


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected fields per event type, with their frequency and when they were first seen."""
    return inspection.schema_drift(_event_records(spark, data_dir))


def scan_event_log(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = ("sub.renewal", "sub.refund"),
    start_offsets: Offsets | None = None,
    end_offsets: Offsets | None = None,
    until: TimestampLike = "2025-03-01",
) -> DataFrame:
    """Scan `topics` over per-partition offset ranges, returning each record's hex key and SHA-256 value hash.

    By default, the scan starts after the offsets recorded in the ledger and ends at the offsets for `until`.
    """
    records = read_table(spark, data_dir, TOPIC_RECORDS)
    if start_offsets is None:
        start_offsets = event_log.offsets_after(
            event_log.filter_topics(read_table(spark, data_dir, LEDGER), topics)
        )
    if end_offsets is None:
        end_offsets = event_log.offsets_at(
            event_log.filter_topics(records, topics), until
        )
    return event_log.scan_log(records, topics, start_offsets, end_offsets).select(
        *KAFKA_POSITION_COLUMNS,
        "arrived_at",
        lower_hex("record_key").alias("key_hex"),
        sha2("record_value", 256).alias("value_sha256"),
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: TimestampLike = END_OF_QUARTER,
    hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Write the event log records within the retention period and report what was retained and dropped."""
    store = Store(spark, store_dir, data_dir)
    return event_log.apply_retention(
        store, read_table(spark, data_dir, TOPIC_RECORDS), as_of, hours
    )


def stamp_idempotency_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing idempotency keys for outbox events and report which supplied keys use the standard format."""
    keyed_events = idempotency.fill_idempotency_keys(read_feed(spark, data_dir, OUTBOX))
    return keyed_events.select("event_id", "day_key", "idempotency_key", "origin")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw outbox events for analysis, keeping the first queued event per business operation."""
    return idempotency.deduplicate_events(read_feed(spark, data_dir, OUTBOX))


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out outbox events whose idempotency key is already in the ledger."""
    unprocessed_events = idempotency.skip_processed(
        read_feed(spark, data_dir, OUTBOX), read_table(spark, data_dir, LEDGER)
    )
    return unprocessed_events.select(
        "event_id", "event_type", "subscription_id", "idempotency_key"
    )


def _event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_event_topics(read_table(spark, data_dir, TOPIC_RECORDS))
