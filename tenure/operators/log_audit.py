"""Checks for actual or potential data loss between the event topics and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, when

from tenure.functions.business import SIGNED_AMOUNT_SQL
from tenure.functions.json_values import with_json_fields, with_json_object
from tenure.model.events import EVENT_COLUMNS
from tenure.model.fields import FieldKind
from tenure.model.tables import ARRIVAL_ORDER, KAFKA_POSITION_COLUMNS
from tenure.operators.event_log import before_offsets, offsets_after
from tenure.operators.messages import decode_records, is_valid, filter_event_topics
from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

_KEY = "idempotency_key"

# The fields that identify a business operation. The three excluded fields may differ between retries.
_OPERATION_COLUMNS = sorted(
    set(EVENT_COLUMNS) - {"event_id", "event_version", "occurred_at"}
)


def reconcile_event_log(
    records_df: DataFrame, ledger_df: DataFrame, dead_letters_df: DataFrame
) -> DataFrame:
    """Reconcile consumed records against the warehouse, taking the consumer's position from the ledger's offsets.

    Ledger rows match a record by Kafka position or idempotency key. The `finding` is
    invalid, booked_twice, booked, differs (in subscription, type or amount), dead_letter or lost.
    """
    consumed_df = before_offsets(
        filter_event_topics(records_df), offsets_after(filter_event_topics(ledger_df))
    )
    expected_entry = expr(
        f"struct(subscription_id, event_type, {SIGNED_AMOUNT_SQL} AS amount_usd)"
    )
    expected_df = decode_records(consumed_df).select(
        *KAFKA_POSITION_COLUMNS,
        when(is_valid(), col(_KEY)).alias(_KEY),
        when(is_valid(), expected_entry).alias("expected"),
    )

    entries_df = ledger_df.select(
        *KAFKA_POSITION_COLUMNS,
        _KEY,
        struct("subscription_id", "event_type", "amount_usd").alias("entry"),
    )
    key_summary_df = entries_df.groupBy(_KEY).agg(
        count("*").alias("key_rows"), F.min("entry").alias("key_entry")
    )
    dead_letter_keys_df = with_json_fields(
        with_json_object(dead_letters_df, "event_payload"), {_KEY: FieldKind.TEXT}
    ).selectExpr(_KEY, "true AS is_filed")
    key_summary_df = key_summary_df.join(dead_letter_keys_df.distinct(), _KEY, "full")

    finding = """CASE
        WHEN expected IS NULL THEN 'invalid'
        WHEN ledger_rows > 1 THEN 'booked_twice'
        WHEN ledger_rows = 1 THEN IF(coalesce(key_entry, other_entry) <=> expected, 'booked', 'differs')
        WHEN is_filed THEN 'dead_letter'
        ELSE 'lost' END AS finding"""
    return (
        lookup_join(
            _with_mismatched_entries(materialize(expected_df.distinct()), entries_df),
            key_summary_df,
            [_KEY],
        )
        .selectExpr(
            "*", "coalesce(key_rows, 0) + coalesce(other_rows, 0) AS ledger_rows"
        )
        .selectExpr(*KAFKA_POSITION_COLUMNS, _KEY, "ledger_rows", finding)
    )


def key_collisions(records_df: DataFrame) -> DataFrame:
    """Return operations that deduplication would drop because a different operation used their key first.

    Each row has the Kafka position of the operation's first record, the fields that differ from
    the key's earliest operation, and the signed amount.
    """
    messages_df = (
        decode_records(filter_event_topics(records_df))
        .filter(is_valid())
        .select(*_OPERATION_COLUMNS, *ARRIVAL_ORDER)
        .distinct()
    )
    operations_df = materialize(
        messages_df.groupBy(*_OPERATION_COLUMNS).agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("first"), count("*").alias("records")
        )
    )
    duplicate_keys_df = materialize(
        operations_df.groupBy(_KEY).count().filter("count > 1").select(_KEY)
    )
    conflicting_df = lookup_join(operations_df, duplicate_keys_df, [_KEY], "inner")
    earliest_df = conflicting_df.groupBy(_KEY).agg(
        min_by(struct(*_OPERATION_COLUMNS), "first").alias("owner")
    )
    field_diffs = ", ".join(
        f"IF({name} <=> owner.{name}, NULL, '{name}')" for name in _OPERATION_COLUMNS
    )
    collisions_df = lookup_join(conflicting_df, earliest_df, [_KEY]).selectExpr(
        *(f"first.{name}" for name in KAFKA_POSITION_COLUMNS),
        _KEY,
        "subscription_id",
        "event_type",
        "records",
        f"array_compact(array({field_diffs})) AS differing_fields",
        f"{SIGNED_AMOUNT_SQL} AS amount_usd",
    )
    return collisions_df.filter("size(differing_fields) > 0")


def _with_mismatched_entries(
    expected_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Add the count and one example of the ledger rows that match a record's Kafka position but not its key."""
    position_matches_df = lookup_join(
        entries_df,
        expected_df.select(*KAFKA_POSITION_COLUMNS, col(_KEY).alias("claimed")),
        KAFKA_POSITION_COLUMNS,
        "inner",
    )
    mismatches_df = (
        position_matches_df.filter(f"({_KEY} = claimed) IS NOT TRUE")
        .groupBy(*KAFKA_POSITION_COLUMNS)
        .agg(count("*").alias("other_rows"), F.min("entry").alias("other_entry"))
    )
    return expected_df.join(mismatches_df, list(KAFKA_POSITION_COLUMNS), "left")
