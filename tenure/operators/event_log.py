"""Offset range reads and retention for a landed event log."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tenure.functions import utc
from tenure.functions.literals import literal_sql
from tenure.model.events import RETENTION_HOURS
from tenure.model.tables import KAFKA_POSITION_COLUMNS, TOPIC_RECORDS, Table
from tenure.sources.exports import deduplicate_feed
from tenure.sources.store import Store
from tenure.sources.topics import PARTITION_COLUMNS, Offsets

RETAINED_LOG = Table(
    "retained_log",
    TOPIC_RECORDS.ddl,
    key=KAFKA_POSITION_COLUMNS,
    split_by="kafka_topic",
)

_MAX_PUSHED_BOUNDS = 128


def offsets_after(df: DataFrame) -> Offsets:
    """Return the next offset (the highest in `df` plus one) for each topic partition."""
    return _collect_partition_offsets(df, F.max("kafka_offset"), shift=1)


def offsets_at(records_df: DataFrame, timestamp: utc.TimestampLike) -> Offsets:
    """Return each partition's lowest offset among records that arrived at or after `timestamp`."""
    return _collect_partition_offsets(
        records_df.filter(utc.in_time_range("arrived_at", timestamp, None)),
        F.min("kafka_offset"),
    )


def between_offsets(records_df: DataFrame, start: Offsets, end: Offsets) -> DataFrame:
    """Filter records to the offset range [`start`, `end`) without a join or a shuffle.

    A partition missing from `start` or `end` is unbounded on that side.
    """
    return records_df.filter(_offset_predicate_sql(start, ">=", otherwise=True)).filter(
        _offset_predicate_sql(end, "<", otherwise=True)
    )


def before_offsets(records_df: DataFrame, end: Offsets) -> DataFrame:
    """Return the records before the `end` offsets, excluding partitions missing from `end`."""
    return records_df.filter(_offset_predicate_sql(end, "<", otherwise=False))


def scan_log(
    records_df: DataFrame, topics: Sequence[str], start: Offsets, end: Offsets
) -> DataFrame:
    """Return the deduplicated records of `topics` in an offset range; see `between_offsets`."""
    return deduplicate_feed(
        between_offsets(filter_topics(records_df, topics), start, end), TOPIC_RECORDS
    )


def filter_topics(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    return df.filter(col("kafka_topic").isin(*topics))


def apply_retention(
    store: Store,
    records_df: DataFrame,
    as_of: utc.TimestampLike,
    hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Write the last `hours` of a landed log and return retention statistics per partition."""
    is_recent = col("arrived_at") >= utc.timestamp_literal(as_of, hours=-hours)
    with store.commit() as commit:
        commit.replace(
            RETAINED_LOG, deduplicate_feed(records_df.filter(is_recent), TOPIC_RECORDS)
        )

    retained_df = store.read(RETAINED_LOG).selectExpr(
        *KAFKA_POSITION_COLUMNS, "true AS is_kept", "length(record_value) AS bytes"
    )
    expired_df = (
        records_df.filter(~is_recent)
        .selectExpr(*KAFKA_POSITION_COLUMNS, "false AS is_kept", "0 AS bytes")
        .distinct()
    )
    return (
        retained_df.unionByName(expired_df)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            expr("count_if(is_kept) AS kept"),
            expr("count_if(NOT is_kept) AS dropped"),
            expr("coalesce(sum(bytes), 0) AS kept_bytes"),
            expr("min(kafka_offset) FILTER (WHERE is_kept) AS first_offset"),
        )
    )


def _collect_partition_offsets(
    df: DataFrame, offset_agg: Column, shift: int = 0
) -> Offsets:
    """Collect one aggregated offset per topic partition and add `shift` to each."""
    offsets = defaultdict(dict)
    for topic, partition, offset in (
        df.dropna(subset=list(KAFKA_POSITION_COLUMNS))
        .groupBy(*PARTITION_COLUMNS)
        .agg(offset_agg)
        .collect()
    ):
        offsets[topic][partition] = offset + shift
    return dict(offsets)


def _offset_predicate_sql(offsets: Offsets, comparison: str, otherwise: bool) -> str:
    """Build an offset filter from a map lookup, plus redundant comparisons that push down for file skipping."""
    bounds = [
        (topic, int(partition), offset)
        for topic, topic_offsets in offsets.items()
        for partition, offset in topic_offsets.items()
    ]
    if not bounds:
        return str(otherwise)
    map_entries = ", ".join(
        f"{literal_sql(f'{partition}:{topic}')}, {offset}BD"
        for topic, partition, offset in bounds
    )
    bound_lookup = f"map({map_entries})[concat(kafka_partition, ':', kafka_topic)]"
    pushdown_predicates = (
        f"(kafka_topic != {literal_sql(topic)} OR kafka_partition != {partition} OR kafka_offset {comparison} {offset})"
        for topic, partition, offset in bounds[:_MAX_PUSHED_BOUNDS]
    )
    return " AND ".join(
        [
            *pushdown_predicates,
            f"coalesce(kafka_offset {comparison} {bound_lookup}, {otherwise})",
        ]
    )
