"""Traffic metrics: topic health, event mix, bursts, hot keys and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    row_number,
    timestamp_seconds,
)

from tenure.functions import utc
from tenure.functions.business import event_topic, lower_hex
from tenure.functions.identifiers import daily_idempotency_key
from tenure.functions.json_values import get_field_sql
from tenure.functions.literals import literal_sql, map_values
from tenure.model.events import DEAD_LETTER_SUFFIX, EVENT_TOPICS, EXPECTED_EVENT_MIX
from tenure.model.tables import KAFKA_POSITION_COLUMNS, Table
from tenure.operators.messages import inspect_records, is_valid, filter_event_topics
from tenure.operators.ordered import running_max, with_running

HEALTH_CHECKS = Table(
    "topic_health_checks",
    "kafka_topic string, check_name string, found bigint, passed boolean",
)

_MUST_BE_ZERO = ("invalid", "key_mismatches", "custom_keys", "misrouted", "dlq_records")
_PASS_CONDITIONS = {"records": "records > 0"} | {
    name: f"{name} = 0" for name in _MUST_BE_ZERO
}

# With this many counters, a frequent-items sketch has an error below 0.1 percent of the row count.
_TRACKED_KEYS = 4096


def topic_health(records: DataFrame) -> DataFrame:
    """Return one row of smoke check results per event topic, including empty topics."""
    expected_key = expr(f"binary(string({get_field_sql('subscription_id')}))")
    violations = {
        "key_mismatches": ~col("record_key").eqNullSafe(expected_key),
        "custom_keys": col("idempotency_key") != daily_idempotency_key(),
        "misrouted": col("kafka_topic") != event_topic(),
    }
    check_counts = (
        inspect_records(filter_event_topics(records))
        .select(
            *KAFKA_POSITION_COLUMNS,
            (~is_valid()).alias("invalid"),
            *(
                (is_valid() & condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .distinct()
        .groupBy("kafka_topic")
        .agg(
            count("*").alias("records"),
            *(count_if(name).alias(name) for name in ("invalid", *violations)),
        )
    )
    source_topic_by_dlq = {topic + DEAD_LETTER_SUFFIX: topic for topic in EVENT_TOPICS}
    dlq_counts = (
        records.filter(col("kafka_topic").isin(*source_topic_by_dlq))
        .groupBy(map_values("kafka_topic", source_topic_by_dlq).alias("kafka_topic"))
        .agg(count_distinct("kafka_partition", "kafka_offset").alias("dlq_records"))
    )
    topics = records.sparkSession.sql(
        f"SELECT explode({literal_sql(EVENT_TOPICS)}) AS kafka_topic"
    )
    return (
        topics.unionByName(check_counts, allowMissingColumns=True)
        .unionByName(dlq_counts, allowMissingColumns=True)
        .groupBy("kafka_topic")
        .agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _PASS_CONDITIONS)
        )
        .withColumn("healthy", expr(" AND ".join(_PASS_CONDITIONS.values())))
    )


def health_checks(health: DataFrame) -> DataFrame:
    """Unpivot the output of `topic_health` into one pass/fail row per topic and check."""
    checks = [
        f"'{name}', {name}, {condition}" for name, condition in _PASS_CONDITIONS.items()
    ]
    return health.selectExpr(
        "kafka_topic",
        f"stack({len(checks)}, {', '.join(checks)}) AS (check_name, found, passed)",
    )


def event_mix(events: DataFrame) -> DataFrame:
    """Compare the observed and expected percentage of each event type."""
    counts = events.groupBy("event_type").agg(
        count("*").alias("event_count"), lit(0).alias("expected_pct")
    )
    expected = events.sparkSession.sql(
        f"SELECT 0L AS event_count, explode({literal_sql(EXPECTED_EVENT_MIX)}) AS (event_type, expected_pct)"
    )
    return (
        counts.unionByName(expected)
        .groupBy("event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.max("expected_pct").alias("expected_pct"),
        )
        .withColumn("all_events", counts.select(F.sum("event_count")).scalar())
        .selectExpr(
            "event_type",
            "event_count",
            "coalesce(100D * event_count / all_events, 0) AS observed_pct",
            "expected_pct",
        )
        .selectExpr("*", "try_divide(observed_pct, expected_pct) AS ratio")
    )


def traffic_bursts(
    records: DataFrame, factor: int = 20, baseline_minutes: int = 1440
) -> DataFrame:
    """Find consecutive minutes in which a topic gets at least 2 records and over `factor` times its trailing mean rate.

    The windows run over per-minute counts, so their size depends only on the time span. The
    baseline is a difference of running totals because Spark would re-aggregate a sliding frame for each row.
    """
    topic_window = Window.partitionBy("kafka_topic").orderBy("minute")

    def count_records_before(minutes: int) -> Column:
        frame = topic_window.rangeBetween(Window.unboundedPreceding, -minutes - 1)
        return coalesce(F.sum("records").over(frame), lit(0))

    return (
        filter_event_topics(records)
        .select(*KAFKA_POSITION_COLUMNS, utc.epoch_minute("arrived_at").alias("minute"))
        .distinct()
        .groupBy("kafka_topic", "minute")
        .agg(count("*").alias("records"))
        .withColumn(
            "baseline", count_records_before(0) - count_records_before(baseline_minutes)
        )
        .filter(
            f"records >= 2 AND records * {baseline_minutes:d} > baseline * {factor:d}"
        )
        .withColumn("burst", col("minute") - row_number().over(topic_window))
        .groupBy("kafka_topic", "burst")
        .agg(
            timestamp_seconds(F.min("minute") * 60).alias("burst_start"),
            count("*").cast("int").alias("burst_minutes"),
            F.sum("records").alias("records"),
            F.max("records").alias("peak_per_minute"),
        )
        .drop("burst")
    )


def hot_keys(records: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find keys that account for at least `min_share` of their topic's rows, as estimated by a fixed-size sketch."""
    max_keys = int(1 / min_share) + 1
    top_k_sql = (
        f"approx_top_k(key_hex, {max_keys}, {max(_TRACKED_KEYS, 50 * max_keys)})"
    )
    return (
        filter_event_topics(records)
        .filter("record_key IS NOT NULL")
        .withColumn("key_hex", lower_hex("record_key"))
        .groupBy("kafka_topic")
        .agg(count("*").alias("topic_rows"), expr(top_k_sql).alias("heaviest"))
        .selectExpr(
            "kafka_topic", "topic_rows", "inline(heaviest) AS (key_hex, estimated_rows)"
        )
        .filter(col("estimated_rows") >= col("topic_rows") * min_share)
        .select("kafka_topic", "key_hex", "topic_rows", "estimated_rows")
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Summarize enqueue delays and out-of-order events per day and event type.

    An event is out of order if it was queued after a newer event of the same subscription. Ties on
    `queued_at` are broken by `occurred_at`, so tied events are never out of order relative to each other.
    """
    order_by = ["queued_at", "occurred_at", "event_id"]
    event_times = events.select("subscription_id", "event_type", *order_by)
    delay_sql = "unix_micros(queued_at) - unix_micros(occurred_at)"
    return (
        with_running(
            event_times,
            ["subscription_id"],
            order_by,
            newest_so_far=running_max("occurred_at"),
        )
        .groupBy(utc.day("queued_at").alias("queued_day"), "event_type")
        .agg(
            count("*").alias("event_count"),
            expr("count_if(newest_so_far > occurred_at) AS out_of_order"),
            expr(f"count_if({delay_sql} > {utc.MICROS_PER_HOUR}) AS over_one_hour"),
            expr(f"max({delay_sql}) AS max_delay_us"),
        )
    )
