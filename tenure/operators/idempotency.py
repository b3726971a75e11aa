"""Idempotency keys for raw, unvalidated events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct

from tenure.functions.business import type_rank
from tenure.functions.identifiers import daily_idempotency_key
from tenure.operators.skew import lookup_join


def fill_idempotency_keys(events_df: DataFrame) -> DataFrame:
    """Fill missing keys with `daily_idempotency_key` and record each key's source in `origin`."""
    origin = (
        "CASE WHEN idempotency_key IS NULL THEN 'stamped' "
        "WHEN idempotency_key = day_key THEN 'standard' ELSE 'custom' END"
    )
    return events_df.withColumn("day_key", daily_idempotency_key()).withColumns(
        {
            "origin": expr(origin),
            "idempotency_key": coalesce("idempotency_key", "day_key"),
        }
    )


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Return the earliest event and the event count for each idempotency key.

    For analysis only. A replay must see every event, because only an applied event marks its key as processed.
    """
    event = struct(
        "occurred_at",
        type_rank().alias("rank"),
        "event_id",
        "event_type",
        "subscription_id",
    )
    return (
        fill_idempotency_keys(events_df)
        .groupBy("idempotency_key")
        .agg(F.min(event).alias("first"), count("*").alias("event_count"))
        .selectExpr(
            "idempotency_key",
            "first.event_id",
            "first.event_type",
            "first.subscription_id",
            "first.occurred_at",
            "event_count",
        )
    )


def skip_processed(events_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the events whose idempotency key is not in the ledger."""
    processed_keys_df = ledger_df.select("idempotency_key").distinct()
    return lookup_join(
        fill_idempotency_keys(events_df),
        processed_keys_df,
        ["idempotency_key"],
        "left_anti",
    ).select(*events_df.columns)
