"""Coverage periods across all of a customer's subscriptions, used for device protection status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least

from tenure.model.lifecycle import CANCELLATION, CHARGE_TYPES, EXPIRY, EXTENSION
from tenure.operators.messages import with_payload
from tenure.operators.ordered import lead, preceding_max, running_max, with_running
from tenure.sources.scratch import materialize

# Timestamps are epoch microseconds here, so the open-ended sentinel can sort after all of them.
_OPEN_END_SENTINEL = 2**63 - 1


def protection_periods(audit_trail: DataFrame) -> DataFrame:
    """Merge each customer's overlapping or adjacent protection intervals into continuous periods.

    `protected_until` is null for an open-ended period, and `lapsed_since` is the end of the previous
    period. An interval starts a new period if all of the customer's earlier intervals ended before it.
    """
    order_by = ["starts", "id"]
    intervals = with_running(
        materialize(_protection_intervals(audit_trail)),
        ["customer_id"],
        order_by,
        covered=preceding_max("ends"),
    )
    intervals = intervals.selectExpr(
        "*", "IF(starts <= covered, NULL, struct(starts, covered)) AS opening"
    )
    return (
        with_running(
            intervals, ["customer_id"], order_by, period=running_max("opening")
        )
        .groupBy("customer_id", "period")
        .agg(
            F.max("ends").alias("ends"),
            count_distinct("subscription_id").alias("subscription_count"),
        )
        .selectExpr(
            "customer_id",
            "timestamp_micros(period.starts) AS protected_from",
            f"timestamp_micros(nullif(ends, {_OPEN_END_SENTINEL})) AS protected_until",
            "subscription_count",
            "timestamp_micros(period.covered) AS lapsed_since",
        )
    )


def _protection_intervals(audit_trail: DataFrame) -> DataFrame:
    """Build an interval from each audit event to the subscription's next event, ignoring refunds.

    An expiry produces no interval, and a cancellation's interval ends no later than its effective date.
    """
    columns = [
        "id",
        "subscription_id",
        "customer_id",
        "unix_micros(created_at) AS starts",
    ]
    cancellations = with_payload(
        audit_trail.filter(col("event_type") == CANCELLATION), "effective_date"
    )
    events = cancellations.selectExpr(
        *columns, "unix_micros(effective_date) AS at_most"
    ).union(
        audit_trail.filter(
            col("event_type").isin(*CHARGE_TYPES, EXTENSION, EXPIRY)
        ).selectExpr(
            *columns, f"IF(event_type = '{EXPIRY}', NULL, {_OPEN_END_SENTINEL})"
        )
    )
    return (
        with_running(
            events, ["subscription_id"], ["starts", "id"], superseded=lead("starts")
        )
        .withColumn("ends", least("at_most", "superseded"))
        .filter("at_most IS NOT NULL AND ends > starts")
        .select("id", "subscription_id", "customer_id", "starts", "ends")
    )
