"""Service log parsing and diagnostic queries for on-call engineers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, max_by, min_by, struct

from tenure.functions import utc
from tenure.functions.json_values import (
    ENTRIES_SQL,
    OBJECT_COLUMN,
    with_json_fields,
    with_json_object,
)
from tenure.functions.literals import list_sql, literal_sql, map_values
from tenure.model.logs import (
    CONSUMER,
    DEAD_LETTERED,
    DELIVERY_COLUMNS,
    DELIVERY_CONFIRMED,
    DELIVERY_FAILED,
    OUTCOMES_BY_MESSAGE,
    LOG_FIELDS,
    RECEIVED,
)
from tenure.model.tables import KAFKA_POSITION_COLUMNS, SERVICE_LOGS, Table
from tenure.operators.messages import filter_event_topics
from tenure.operators.ordered import row_number, with_running
from tenure.operators.skew import lookup_join, repartition_for_cores
from tenure.sources.exports import deduplicate_feed
from tenure.sources.scratch import materialize
from tenure.sources.topics import PARTITION_COLUMNS

_KINDS = {field.name: field.kind for field in LOG_FIELDS}
_FIELDS_DDL = ", ".join(
    f"{DELIVERY_COLUMNS.get(name, name)} {kind.sql_type}"
    for name, kind in _KINDS.items()
)

TYPED_LOGS = Table(
    "typed_logs",
    f"line_id bigint, corrupt boolean, {_FIELDS_DDL}, extra_fields array<string>, "
    "extra_values map<string,string>, corrupt_line string, container string, shipped_at timestamp",
    key=("line_id",),
)

FROM_CONSUMER = f"service = '{CONSUMER}'"


def parse_logs(logs: DataFrame) -> DataFrame:
    """Parse raw logs into the TYPED_LOGS schema, keeping unknown fields as JSON and corrupt lines verbatim."""
    parsed = with_json_object(
        repartition_for_cores(deduplicate_feed(logs, SERVICE_LOGS)), "log_line"
    )
    extra_fields_sql = (
        f"map_filter({ENTRIES_SQL}, (name, value) -> name NOT IN ({list_sql(_KINDS)}))"
    )
    return (
        with_json_fields(parsed, _KINDS)
        .withColumnsRenamed(DELIVERY_COLUMNS)
        .selectExpr(
            "*",
            f"{OBJECT_COLUMN} IS NULL AS corrupt",
            f"IF({OBJECT_COLUMN} IS NULL, log_line, NULL) AS corrupt_line",
            f"transform_values({extra_fields_sql}, (name, value) -> to_json(value)) AS extra_values",
        )
        .selectExpr("*", "sort_array(map_keys(extra_values)) AS extra_fields")
        .selectExpr(*TYPED_LOGS.columns)
    )


def extract_log_fields(
    logs: DataFrame, *fields: str, kept: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Extract `fields` from raw logs, passing through the `kept` columns. Missing or invalid fields are null.

    The `inline` generator blocks predicate pushdown, so downstream filters do not parse the fields again.
    """
    parsed = with_json_fields(
        with_json_object(repartition_for_cores(logs), "log_line"),
        {name: _KINDS[name] for name in fields},
    )
    return parsed.selectExpr(
        *kept, f"inline(array(struct({', '.join(f'`{name}`' for name in fields)})))"
    )


def prefilter_lines(logs: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Before parsing, keep only lines containing one of `substrings` or a Unicode escape, which could hide a match."""
    return logs.filter(
        " OR ".join(
            f"contains(log_line, {literal_sql(substring)})"
            for substring in (*substrings, "\\u")
        )
    )


def filter_by_message(
    logs: DataFrame, messages: Sequence[str], *fields: str
) -> DataFrame:
    """Return `line_id`, `msg` and `fields` for the distinct lines whose `msg` is in `messages`."""
    return (
        extract_log_fields(prefilter_lines(logs, messages), "msg", *fields)
        .filter(f"msg IN ({list_sql(messages)})")
        .distinct()
    )


def intake_trail(logs: DataFrame, event_type: str | None = None) -> DataFrame:
    """Return the messages received by the consumer. A `delivery_no` above 1 indicates a redelivery."""
    detail_fields = ("ts", *KAFKA_POSITION_COLUMNS, "event_type", "event_id")
    received = materialize(
        filter_by_message(logs, [RECEIVED], "service", *detail_fields).filter(
            FROM_CONSUMER
        )
    )
    numbered = with_running(
        received.withColumn("untimed", isnull("ts")),
        KAFKA_POSITION_COLUMNS,
        ["untimed", "ts", "line_id"],
        number=row_number(),
    )
    has_position = " AND ".join(
        f"{name} IS NOT NULL" for name in KAFKA_POSITION_COLUMNS
    )
    deliveries = numbered.selectExpr(
        "line_id", *detail_fields, f"IF({has_position}, number, NULL) AS delivery_no"
    )
    return (
        deliveries
        if event_type is None
        else deliveries.filter(col("event_type") == event_type)
    )


def dead_letter_lines(
    logs: DataFrame,
    as_of: utc.TimestampLike,
    hours: float = 1,
    subscription_id: str | None = None,
) -> DataFrame:
    """Return the dead-letter log lines from the `hours` before `as_of`, enriched with the subscription ID.

    These lines identify only the event, so the subscription is looked up from other lines with the same `event_id`.
    """
    detail_fields = ("event_id", "source_topic", "dlq_reason", "retry_count")
    is_recent = (
        col("ts") >= utc.timestamp_literal(as_of, hours=-hours)
    ) & utc.in_time_range("ts", None, as_of)
    dlq_logs = materialize(
        filter_by_message(logs, [DEAD_LETTERED], "ts", *detail_fields).filter(is_recent)
    )
    subscription_logs = extract_log_fields(
        prefilter_lines(logs, ["subscription_id"]), "event_id", "subscription_id"
    )
    subscription_lookup = (
        subscription_logs.join(dlq_logs, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.min("subscription_id").alias("subscription_id"))
    )
    enriched = lookup_join(dlq_logs, subscription_lookup, ["event_id"]).select(
        "line_id", "ts", "subscription_id", *detail_fields
    )
    return (
        enriched
        if subscription_id is None
        else enriched.filter(col("subscription_id") == subscription_id)
    )


def delivery_outcomes(logs: DataFrame) -> DataFrame:
    """Return confirmed and failed delivery counts and the highest confirmed offset per topic partition."""
    is_confirmed = f"msg = '{DELIVERY_CONFIRMED}'"
    return (
        filter_by_message(
            logs, [DELIVERY_CONFIRMED, DELIVERY_FAILED], *DELIVERY_COLUMNS
        )
        .groupBy(
            col("topic").alias("kafka_topic"), col("partition").alias("kafka_partition")
        )
        .agg(
            expr(f"count_if({is_confirmed}) AS confirmed"),
            expr(f"count_if(NOT {is_confirmed}) AS failed"),
            expr(f"max(`offset`) FILTER (WHERE {is_confirmed}) AS highest_offset"),
        )
        .selectExpr("*", "failed / (confirmed + failed) AS failure_rate")
    )


def consumer_lag(records: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute consumer lag per partition as the number of records past the highest received offset."""
    received_offsets = (
        filter_event_topics(
            filter_by_message(
                logs, [RECEIVED], "service", *KAFKA_POSITION_COLUMNS
            ).filter(FROM_CONSUMER)
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.max("kafka_offset").alias("received_offset"))
    )
    is_pending = "(kafka_offset > received_offset) IS NOT FALSE"
    return (
        lookup_join(
            filter_event_topics(records),
            materialize(received_offsets),
            PARTITION_COLUMNS,
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.max("kafka_offset").alias("end_offset"),
            F.max("received_offset").alias("received_offset"),
            expr(
                f"count(DISTINCT IF({is_pending}, kafka_offset, NULL)) AS lag_records"
            ),
            expr(f"min(IF({is_pending}, arrived_at, NULL)) AS oldest_waiting_at"),
        )
    )


def message_trace(
    records: DataFrame, logs: DataFrame, since: utc.TimestampLike | None = None
) -> DataFrame:
    """Derive each record's processing outcome from the consumer logs, including `never_received` and `unfinished`."""
    consumer_logs = materialize(
        filter_by_message(
            logs,
            [RECEIVED, *OUTCOMES_BY_MESSAGE],
            "service",
            "ts",
            "event_id",
            *KAFKA_POSITION_COLUMNS,
        ).filter(f"{FROM_CONSUMER} AND ts IS NOT NULL")
    )
    sort_key = struct("ts", "line_id")
    received = (
        consumer_logs.filter(col("msg") == RECEIVED)
        .groupBy(*KAFKA_POSITION_COLUMNS)
        .agg(
            count("*").alias("receipts"),
            F.min("ts").alias("first_received_at"),
            min_by("event_id", sort_key).alias("event_id"),
        )
    )
    outcomes = (
        consumer_logs.filter(col("msg") != RECEIVED)
        .groupBy("event_id")
        .agg(max_by(map_values("msg", OUTCOMES_BY_MESSAGE), sort_key).alias("fate"))
    )
    record_positions = (
        filter_event_topics(records)
        .filter(utc.in_time_range("arrived_at", since, None))
        .select(*KAFKA_POSITION_COLUMNS)
        .distinct()
    )
    return record_positions.join(
        lookup_join(received, outcomes, ["event_id"]),
        list(KAFKA_POSITION_COLUMNS),
        "left",
    ).selectExpr(
        *KAFKA_POSITION_COLUMNS,
        "coalesce(receipts, 0) AS receipts",
        "first_received_at",
        "event_id",
        "IF(receipts IS NULL, 'never_received', coalesce(fate, 'unfinished')) AS fate",
    )
