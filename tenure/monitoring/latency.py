"""Message processing latency metrics per service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from tenure.functions import utc
from tenure.model.logs import FAILED, PROCESSED
from tenure.monitoring.logs import filter_by_message
from tenure.operators.ordered import running_sum, with_running
from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

# KLL sketch size. Quantiles are exact up to this many values; beyond that, the rank error is
# within about 0.1 percent.
SKETCH_SIZE = 4096


def latency_sla(logs: DataFrame, limit_ms: float = 500) -> DataFrame:
    """Compute a latency histogram, exact percentiles and p99 SLA status per service and event type.

    Spark's exact percentile holds all of a group's values in one task. To avoid that, count the rows
    per duration first and derive the percentiles from the cumulative counts.
    """
    duration_counts = materialize(
        _parse_durations(logs)
        .groupBy(struct("service", "event_type").alias("series"), "duration_ms")
        .agg(
            count("*").alias("lines"), count_if(col("msg") == FAILED).alias("failures")
        )
    )
    series_totals = duration_counts.groupBy("series").agg(
        F.sum("lines").alias("all_lines")
    )
    cumulative_counts = with_running(
        lookup_join(duration_counts, series_totals, ["series"], "inner"),
        ["series"],
        ["duration_ms"],
        lines_so_far=running_sum("lines"),
    )

    def count_lines_where(condition: str) -> Column:
        return expr(f"sum(IF({condition}, lines, 0))")

    def percentile(percent: int) -> Column:
        return expr(
            f"min(duration_ms) FILTER (WHERE lines_so_far * 100 >= all_lines * {percent})"
        )

    return (
        cumulative_counts.groupBy("series.service", "series.event_type")
        .agg(
            F.sum("lines").alias("messages"),
            F.sum("failures").alias("failures"),
            count_lines_where("duration_ms < 50").alias("below_50"),
            count_lines_where("duration_ms >= 50 AND duration_ms < 100").alias(
                "from_50"
            ),
            count_lines_where("duration_ms >= 100 AND duration_ms < 500").alias(
                "from_100"
            ),
            count_lines_where("duration_ms >= 500").alias("from_500"),
            percentile(50).alias("p50_ms"),
            percentile(99).alias("p99_ms"),
        )
        .withColumn("sla_met", col("p99_ms") < limit_ms)
    )


def daily_sketches(logs: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of durations per service, event type and UTC day."""
    return (
        _parse_durations(logs, "ts")
        .dropna(subset=["service", "event_type", "ts"])
        .groupBy("service", "event_type", utc.day("ts").alias("log_day"))
        .agg(
            count("*").alias("messages"),
            expr(f"kll_sketch_agg_double(duration_ms, {SKETCH_SIZE}) AS sketch"),
        )
    )


def latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Compute approximate percentiles per day, plus a rollup across all days with a null `log_day`."""
    return (
        sketches.withColumn("log_day", expr("explode(array(log_day, NULL))"))
        .groupBy("service", "event_type", "log_day")
        .agg(
            F.sum("messages").alias("messages"),
            expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) AS sketch"),
        )
        .selectExpr(
            "* EXCEPT (sketch)",
            *(
                f"kll_sketch_get_quantile_double(sketch, 0.{percent}D) AS p{percent}_ms"
                for percent in (50, 95, 99)
            ),
        )
    )


def _parse_durations(logs: DataFrame, *extra_fields: str) -> DataFrame:
    completion_logs = filter_by_message(
        logs, [PROCESSED, FAILED], "service", "event_type", "duration_ms", *extra_fields
    )
    return completion_logs.filter("duration_ms IS NOT NULL")
