"""Consumer monitoring based on its log stream: windowed statistics and stalled-message alarms."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tenure.functions import utc
from tenure.functions.literals import list_sql
from tenure.model.logs import (
    DEAD_LETTERED,
    ERROR_LEVELS,
    OUTCOMES_BY_MESSAGE,
    PROCESSED,
    RECEIVED,
    SKIPPED,
)
from tenure.model.tables import Table
from tenure.monitoring.logs import FROM_CONSUMER, filter_by_message, extract_log_fields
from tenure.operators.history import unseen
from tenure.operators.skew import lookup_join, only_keys_of
from tenure.session import run_concurrently
from tenure.sources.scratch import materialize
from tenure.sources.store import Commit, Store
from tenure.streaming.runner import UNTIL_CAUGHT_UP, Trigger, write_to_store

CONSUMER_STATS = Table(
    "consumer_stats",
    "window_start timestamp, processed bigint, skipped bigint, dead_letters bigint, errors bigint",
    key=("window_start",),
)
STALL_ALARMS = Table(
    "stall_alarms",
    "line_id bigint, event_id string, kafka_topic string, received_at timestamp, is_open boolean",
    key=("line_id",),
)
LOGGED_OUTCOMES = Table("logged_outcomes", "event_id string, ts timestamp")
COUNTED_LINES = Table(
    "counted_lines", "shipped_at timestamp, line_id bigint", key=("line_id",)
)

_WINDOW_MICROS = utc.MICROS_PER_MINUTE // 2
_COUNT_CONDITIONS = {
    "processed": f"msg = '{PROCESSED}'",
    "skipped": f"msg = '{SKIPPED}'",
    "dead_letters": f"msg = '{DEAD_LETTERED}'",
    "errors": f"level IN ({list_sql(ERROR_LEVELS)})",
}


def start_stats(
    lines: DataFrame, store: Store, checkpoint: str, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Start a query that maintains consumer counts in 30-second tumbling windows.

    Lines are deduplicated by id against those already counted, and there is no watermark. Each line
    is counted exactly once in its event-time window, however far the log shipper lags.
    """
    return write_to_store(lines, store, checkpoint, trigger, _update_stats)


def start_stall_alarms(
    lines: DataFrame, store: Store, checkpoint: str, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Start a query that tracks received messages with no logged outcome within one minute.

    An outcome may arrive hours late or before its receipt. A stream-stream join would eventually
    have to evict its state, whereas this query clears the alarm whenever the outcome arrives.
    """
    return write_to_store(lines, store, checkpoint, trigger, _update_alarms)


def _update_stats(commit: Commit, lines: DataFrame) -> None:
    def extract_metrics(raw_df: DataFrame) -> DataFrame:
        parsed_df = extract_log_fields(
            raw_df, "service", "ts", "msg", "level", kept=COUNTED_LINES.columns
        )
        return parsed_df.filter(f"{FROM_CONSUMER} AND ts IS NOT NULL").selectExpr(
            *COUNTED_LINES.columns,
            f"timestamp_micros({utc.epoch_periods_sql('ts', _WINDOW_MICROS)} * {_WINDOW_MICROS}) AS window_start",
            *(
                f"IF({condition}, 1L, 0L) AS {name}"
                for name, condition in _COUNT_CONDITIONS.items()
            ),
        )

    new_lines = materialize(
        unseen(
            lines,
            commit.read(COUNTED_LINES),
            COUNTED_LINES.columns,
            slim=extract_metrics,
        )
    )
    existing_stats = commit.read(
        CONSUMER_STATS, partial(only_keys_of, new_lines, keys=CONSUMER_STATS.key)
    )
    by_window = (
        new_lines.select(*CONSUMER_STATS.columns)
        .union(existing_stats)
        .groupBy("window_start")
    )
    run_concurrently(
        commit.spark,
        lambda: commit.upsert(
            CONSUMER_STATS,
            by_window.agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)),
        ),
        lambda: commit.append(COUNTED_LINES, new_lines),
    )


def _update_alarms(commit: Commit, lines: DataFrame) -> None:
    consumer_logs = materialize(
        filter_by_message(
            lines,
            [RECEIVED, *OUTCOMES_BY_MESSAGE],
            "service",
            "ts",
            "event_id",
            "kafka_topic",
        ).filter(f"{FROM_CONSUMER} AND ts IS NOT NULL AND event_id IS NOT NULL")
    )
    event_id_filter = partial(only_keys_of, consumer_logs, keys=["event_id"])
    receipts = consumer_logs.filter(col("msg") == RECEIVED).withColumns(
        {"received_at": col("ts"), "is_open": lit(False)}
    )
    open_alarms = commit.read(STALL_ALARMS, event_id_filter).filter("is_open")
    outcomes = consumer_logs.filter(col("msg") != RECEIVED).select(
        *LOGGED_OUTCOMES.columns
    )
    evaluated_receipts = _match_outcomes(
        open_alarms.union(receipts.select(*STALL_ALARMS.columns)),
        outcomes.union(commit.read(LOGGED_OUTCOMES, event_id_filter)),
    )
    alarm_updates = evaluated_receipts.filter("is_open = is_answered").withColumn(
        "is_open", ~col("is_answered")
    )
    run_concurrently(
        commit.spark,
        lambda: commit.upsert(STALL_ALARMS, alarm_updates.distinct()),
        lambda: commit.append(LOGGED_OUTCOMES, outcomes),
    )


def _match_outcomes(receipts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Flag receipts with an outcome within 60 seconds, using minute buckets to avoid range join fan-out.
    Only the last outcome in the receipt's minute and the first in the next minute need to be checked.
    """
    outcomes_by_minute = (
        outcomes.selectExpr("*", "explode(array(0, 1)) AS minutes_back")
        .groupBy(
            "event_id", (utc.epoch_minute("ts") - col("minutes_back")).alias("minute")
        )
        .agg(
            expr("max(ts) FILTER (WHERE minutes_back = 0) AS last_in_minute"),
            expr("min(ts) FILTER (WHERE minutes_back = 1) AS first_in_next"),
        )
    )
    delay_sql = "unix_micros(first_in_next) - unix_micros(received_at)"
    has_outcome_sql = f"(last_in_minute >= received_at OR {delay_sql} <= {utc.MICROS_PER_MINUTE}) IS TRUE AS is_answered"
    joined_df = lookup_join(
        receipts.withColumn("minute", utc.epoch_minute("received_at")),
        outcomes_by_minute,
        ["event_id", "minute"],
    )
    return joined_df.selectExpr(*receipts.columns, has_outcome_sql)
