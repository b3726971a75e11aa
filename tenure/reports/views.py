"""The four reporting views over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, unix_micros

from tenure.functions import utc
from tenure.functions.business import total
from tenure.model.lifecycle import ACTIVE
from tenure.model.tables import (
    CUSTOMERS,
    DEAD_LETTERS,
    SUBSCRIPTIONS,
    AUDIT_TRAIL,
    WAREHOUSE_TABLES,
)
from tenure.operators.skew import lookup_join
from tenure.sources.store import Snapshot


def register_views(snapshot: Snapshot, as_of: utc.TimestampLike) -> None:
    """Register each warehouse table as a temp view under its own name, and each report as `v_<name>`."""
    subscriptions = snapshot.read(SUBSCRIPTIONS)
    views = {table.name: snapshot.read(table) for table in WAREHOUSE_TABLES} | {
        "v_subscription_summary": subscription_summary(
            subscriptions, snapshot.read(CUSTOMERS), snapshot.read(AUDIT_TRAIL)
        ),
        "v_expiring_soon": expiring_soon(subscriptions, as_of),
        "v_dlq_summary": dlq_summary(snapshot.read(DEAD_LETTERS)),
        "v_revenue_by_plan": revenue_by_plan(subscriptions),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def subscription_summary(
    subscriptions: DataFrame, customers: DataFrame, audit_trail: DataFrame
) -> DataFrame:
    """Return each subscription with its customer details, audit event count and latest event time.

    The audit trail is aggregated before the join, so the join shuffles only one row per subscription.
    """
    event_stats = audit_trail.groupBy(col("subscription_id").alias("id")).agg(
        count("*").alias("event_count"), F.max("created_at").alias("last_event_at")
    )
    customer_lookup = customers.selectExpr("id AS customer_id", "email", "name")
    return (
        lookup_join(subscriptions, customer_lookup, ["customer_id"], "inner")
        .join(event_stats, "id", "left")
        .selectExpr(
            "id",
            "email",
            "name",
            "plan",
            "status",
            "expires_at",
            "amount_usd",
            "coalesce(event_count, 0) AS event_count",
            "last_event_at",
        )
    )


def expiring_soon(
    subscriptions: DataFrame, as_of: utc.TimestampLike, days: int = 7
) -> DataFrame:
    """Return active subscriptions that expire after `as_of` and at most `days` days later."""
    as_of_ts = utc.timestamp_literal(as_of)
    expires_at = col("expires_at")
    micros_until_expiry = unix_micros(expires_at) - unix_micros(as_of_ts)
    return subscriptions.filter(
        (col("status") == ACTIVE)
        & (expires_at > as_of_ts)
        & (expires_at <= utc.timestamp_literal(as_of, days=days))
    ).select(
        "id",
        "customer_id",
        "plan",
        "expires_at",
        "amount_usd",
        "auto_renew",
        floor(micros_until_expiry / utc.MICROS_PER_DAY)
        .cast("int")
        .alias("days_until_expiry"),
    )


def dlq_summary(dead_letters: DataFrame) -> DataFrame:
    """Count unresolved and resolved dead letters per topic. A null `resolved` counts as unresolved."""
    return dead_letters.groupBy("source_topic").agg(
        expr("count_if(resolved IS NOT TRUE) AS unresolved_count"),
        expr("count_if(resolved) AS resolved_count"),
        expr(
            "min(created_at) FILTER (WHERE resolved IS NOT TRUE) AS oldest_unresolved_at"
        ),
    )


def revenue_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Compute monthly recurring revenue per plan as the unadjusted sum of active subscription amounts."""
    return (
        subscriptions.filter(col("status") == ACTIVE)
        .groupBy("plan")
        .agg(
            count("*").alias("active_subscriptions"),
            total("amount_usd").alias("mrr_usd"),
        )
    )
