"""Dunning recovery metrics for declined renewals and their retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tenure.functions.business import list_price, total
from tenure.operators.ordered import lead, lag, running_max, with_running

_ORDER = ["charged_at", "charge_id"]


def dunning_recovery(charges: DataFrame) -> DataFrame:
    """Aggregate dunning cases, revenue at risk and recoveries by payment method and attempt.

    Expects deduplicated charges. A decline opens a case and sets its payment method and amount. The
    subscription's next charge continues the case if it has a higher attempt number, or is the same
    attempt declined again. A case is recovered if its last charge succeeded.
    """
    completed_attempts = charges.filter(
        "charge_kind = 'renewal' AND succeeded IS NOT NULL"
    ).select(
        "subscription_id",
        *_ORDER,
        "payment_method",
        coalesce("amount_usd", list_price(), lit(0)).alias("amount_usd"),
        struct(coalesce("attempt", lit(1)).alias("attempt"), "succeeded").alias("this"),
    )
    attempts = with_running(
        completed_attempts,
        ["subscription_id"],
        _ORDER,
        before=lag("this"),
        after=lead("this"),
    )
    attempts = attempts.withColumns(
        {
            "joins": _continues_case("before", "this"),
            "is_last": ~_continues_case("this", "after"),
        }
    )
    case_attempts = attempts.filter("joins OR NOT this.succeeded").withColumn(
        "opening", when(~col("joins"), struct(*_ORDER, "payment_method", "amount_usd"))
    )

    is_new_attempt = expr("NOT joins OR this.attempt > before.attempt")
    is_recovery = col("this.succeeded")
    attempt_metrics = (
        with_running(
            case_attempts, ["subscription_id"], _ORDER, opened=running_max("opening")
        )
        .groupBy(
            col("opened.payment_method").alias("payment_method"),
            col("this.attempt").alias("attempt"),
        )
        .agg(
            count_if(is_new_attempt).alias("cases"),
            total(when(is_new_attempt, col("opened.amount_usd"))).alias("at_risk_usd"),
            count_if(is_recovery).alias("recovered"),
            count_if(col("is_last") & ~is_recovery).alias("unrecovered"),
            total(when(is_recovery, col("amount_usd"))).alias("recovered_usd"),
            count("opening").alias("openings"),
        )
    )
    method_window = Window.partitionBy("payment_method")
    rates = {
        "recovery_rate": col("recovered") / col("cases"),
        "cumulative_rate": F.sum("recovered").over(method_window.orderBy("attempt"))
        / F.sum("openings").over(method_window),
    }
    return attempt_metrics.withColumns(rates).drop("openings")


def _continues_case(earlier: str, later: str) -> Column:
    is_retry = f"{later}.attempt > {earlier}.attempt OR ({later}.attempt = {earlier}.attempt AND NOT {later}.succeeded)"
    return expr(f"(NOT {earlier}.succeeded AND ({is_retry})) IS TRUE")
