"""Periodic point-in-time snapshots of subscription state.

Models are trained on the earlier snapshots, whose outcomes are known, and applied to the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from tenure.functions import utc
from tenure.model.lifecycle import ACTIVE, CANCELLATION, EXPIRY, REFUND, RENEWAL
from tenure.operators.messages import with_payload

IS_CHURN = f"event_type IN ('{CANCELLATION}', '{EXPIRY}')"

_LATEST_VALUE_EXPRS = {
    "status": "new_status",
    "expiry": "coalesce(expires_at, new_expiry)",
    "auto_renew": "auto_renew",
    "plan": "plan",
    "source": "source",
}
_COUNT_CONDITIONS = {
    "renewals": f"event_type = '{RENEWAL}'",
    "refunds": f"event_type = '{REFUND}'",
    "lapses": IS_CHURN,
}


def build_active_snapshots(
    audit_log: DataFrame, cutoff: utc.TimestampLike, period_days: int
) -> DataFrame:
    """Return one row per active subscription for each `periods_ago`, from 0 back to the start of the log.

    Each row has the snapshot time `as_of`; the latest expiry, auto_renew, plan and source; cumulative
    counts of renewals, refunds and lapses; and whether the subscription `churned` in the following
    period, which is false for the latest snapshot. Rows at or after `cutoff` are ignored.
    """
    events = with_payload(
        audit_log.filter(utc.in_time_range("created_at", None, cutoff)),
        "expires_at",
        "new_expiry",
        "auto_renew",
        "plan",
        "source",
    ).withColumn("cut", utc.timestamp_literal(cutoff))

    age_sql = f"int((unix_micros(cut) - unix_micros(created_at) - 1) div {period_days * utc.MICROS_PER_DAY})"
    per_period = events.groupBy(
        "subscription_id", "cut", F.expr(age_sql).alias("age")
    ).agg(
        *(
            F.expr(
                f"max(IF({expr} IS NULL, NULL, struct(created_at, id, {expr} AS value))) AS {name}"
            )
            for name, expr in _LATEST_VALUE_EXPRS.items()
        ),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        ),
    )

    # Forward-fill the state until the next period with events. Even a hot subscription key
    # has only one row per period in this window.
    window_sql = "OVER (PARTITION BY subscription_id ORDER BY age DESC)"
    return (
        per_period.selectExpr(
            "subscription_id",
            "cut",
            "age",
            *(
                f"(max({name}) {window_sql}).value AS {name}"
                for name in _LATEST_VALUE_EXPRS
            ),
            *(f"sum({name}) {window_sql} AS {name}" for name in _COUNT_CONDITIONS),
            f"lead(age, 1, -1) {window_sql} + 1 AS youngest",
            f"lead(lapses, 1, 0) {window_sql} > 0 AS lapses_next",
        )
        .filter(col("status") == ACTIVE)
        .withColumn("periods_ago", explode(sequence("youngest", "age")))
        .withColumn("churned", F.expr("lapses_next AND periods_ago = youngest"))
        .withColumn("as_of", utc.add_days("cut", f"-periods_ago * {period_days}"))
        .drop("cut", "status", "age", "youngest", "lapses_next")
    )
