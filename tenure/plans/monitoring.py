"""Jobs that monitor the pipeline's topics, service logs and dead-letter queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.functions.utc import TimestampLike
from tenure.model.tables import DEAD_LETTERS, OUTBOX, SERVICE_LOGS, TOPIC_RECORDS
from tenure.monitoring import latency, logs, traffic, triage
from tenure.plans.dates import END_OF_QUARTER, LOGS_START
from tenure.sources.exports import read_feed, read_table, read_tables
from tenure.sources.scratch import materialize
from tenure.sources.store import Store


def topic_health(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run health checks on each event topic and save the pass/fail results."""
    health = materialize(
        traffic.topic_health(read_table(spark, data_dir, TOPIC_RECORDS))
    )
    with Store(spark, store_dir, data_dir).commit() as commit:
        commit.replace(traffic.HEALTH_CHECKS, traffic.health_checks(health))
    return health


def scan_service_logs(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON logs from all services into a single typed table."""
    store = Store(spark, store_dir, data_dir)
    with store.commit() as commit:
        commit.append_new(
            logs.TYPED_LOGS, logs.parse_logs(read_table(spark, data_dir, SERVICE_LOGS))
        )
    return store.read(logs.TYPED_LOGS).drop(
        "extra_values", "corrupt_line", "container", "shipped_at"
    )


def intake_trail(
    spark: SparkSession, data_dir: str, *, event_type: str | None = None
) -> DataFrame:
    """List the messages received by the consumer, flagging redeliveries."""
    return logs.intake_trail(read_table(spark, data_dir, SERVICE_LOGS), event_type)


def latency_sla(
    spark: SparkSession, data_dir: str, *, limit_ms: float = 500.0
) -> DataFrame:
    """Report the latency histogram, failures and p99 SLA compliance per service and event type."""
    return latency.latency_sla(read_table(spark, data_dir, SERVICE_LOGS), limit_ms)


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and all-time latency percentiles from mergeable sketches."""
    return latency.latency_percentiles(
        latency.daily_sketches(read_table(spark, data_dir, SERVICE_LOGS))
    )


def dlq_log_search(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike = END_OF_QUARTER,
    hours: float = 1.0,
    subscription_id: str | None = None,
) -> DataFrame:
    """Return recent dead-letter log lines with their associated subscriptions."""
    return logs.dead_letter_lines(
        read_table(spark, data_dir, SERVICE_LOGS), as_of, hours, subscription_id
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report acknowledged and failed sends and the highest acknowledged offset per topic partition."""
    return logs.delivery_outcomes(read_table(spark, data_dir, SERVICE_LOGS))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag for each partition of the event topics."""
    return logs.consumer_lag(*read_tables(spark, data_dir, TOPIC_RECORDS, SERVICE_LOGS))


def message_trace(
    spark: SparkSession, data_dir: str, *, since: TimestampLike = LOGS_START
) -> DataFrame:
    """Trace each record through the consumer logs to find lost and partially processed messages."""
    return logs.message_trace(
        *read_tables(spark, data_dir, TOPIC_RECORDS, SERVICE_LOGS), since
    )


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of outbox event types with the expected traffic mix."""
    return traffic.event_mix(read_feed(spark, data_dir, OUTBOX))


def traffic_bursts(
    spark: SparkSession, data_dir: str, *, factor: int = 20
) -> DataFrame:
    """Report the duration and peak of traffic bursts on each event topic, for capacity planning."""
    return traffic.traffic_bursts(read_table(spark, data_dir, TOPIC_RECORDS), factor)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the enqueue delay of outbox events and how often they arrive out of order."""
    return traffic.late_arrivals(read_feed(spark, data_dir, OUTBOX))


def hot_keys_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.015
) -> DataFrame:
    """Detect hot partition keys in each event topic without counting every key."""
    return traffic.hot_keys(read_table(spark, data_dir, TOPIC_RECORDS), share)


def dlq_reason_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead-letter error reasons and tracebacks into recurring causes for triage."""
    return triage.reason_groups(read_table(spark, data_dir, DEAD_LETTERS))
