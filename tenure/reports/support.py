"""Batch lookups for customer support and compliance teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, max_by

from tenure.functions import utc
from tenure.functions.business import (
    actor_kind,
    agent_id,
    event_actor,
    is_agent,
    has_agent_id,
    total,
)
from tenure.model.lifecycle import CANCELLATION, CANCELLED, REFUND
from tenure.operators.messages import with_payload
from tenure.operators.ordered import lead, row_number, with_row_numbers, with_running
from tenure.operators.skew import lookup_join


def subscription_detail(
    subscriptions: DataFrame, customers: DataFrame, requested_ids: DataFrame
) -> DataFrame:
    """Return one row per subscription in `requested_ids.subscription_id`, joined to its customer details."""
    distinct_ids = requested_ids.selectExpr("subscription_id AS id").distinct()
    customer_details = customers.selectExpr(
        "id AS customer_id", "email", "name", "country"
    )
    joined = lookup_join(
        subscriptions.join(distinct_ids, "id", "left_semi"),
        customer_details,
        ["customer_id"],
        "inner",
    )
    return joined.select(*subscriptions.columns, "email", "name", "country")


def filter_subscriptions(
    subscriptions: DataFrame,
    customer_id: str | None = None,
    statuses: Sequence[str] = (),
    plans: Sequence[str] = (),
    expires_from: utc.TimestampLike | None = None,
    expires_before: utc.TimestampLike | None = None,
) -> DataFrame:
    """Return the subscriptions that match all of the given filters."""
    matches = subscriptions.filter(
        utc.in_time_range("expires_at", expires_from, expires_before)
    )
    if customer_id is not None:
        matches = matches.filter(col("customer_id") == customer_id)
    if statuses:
        matches = matches.filter(col("status").isin(*statuses))
    if plans:
        matches = matches.filter(col("plan").isin(*plans))
    return matches


def paginate_subscriptions(subscriptions: DataFrame, page_size: int) -> DataFrame:
    """Paginate subscriptions in id order. Page numbers and row numbers within a page are 1-based."""
    projected = subscriptions.select(
        "id", "customer_id", "plan", "expires_at", "amount_usd"
    )
    return with_row_numbers(projected, ["id"], "position", first=0).selectExpr(
        "id",
        f"position div {page_size:d} + 1 AS page_no",
        f"int(position % {page_size:d} + 1) AS row_no",
        "* EXCEPT (id, position)",
    )


def subscription_history(audit_trail: DataFrame) -> DataFrame:
    """Number each subscription's audit events in id order and add the next event's timestamp."""
    detail_columns = (
        "event_type",
        "previous_status",
        "new_status",
        "performed_by",
        "created_at",
    )
    events = audit_trail.select("id", "subscription_id", *detail_columns)
    numbered = with_running(
        events,
        ["subscription_id"],
        ["id"],
        seq=row_number(),
        next_event_at=lead("created_at"),
    )
    return numbered.select(
        "id", "subscription_id", "seq", *detail_columns, "next_event_at"
    )


def audit_search(
    audit_trail: DataFrame,
    agent: str | None = None,
    subscription_id: str | None = None,
    start: utc.TimestampLike | None = None,
    end: utc.TimestampLike | None = None,
) -> DataFrame:
    """Return service agents' audit events that match the filters, numbered newest first per agent."""
    matches = audit_trail.filter(
        has_agent_id() & utc.in_time_range("created_at", start, end)
    ).withColumn("agent_id", agent_id())
    if agent is not None:
        matches = matches.filter(col("agent_id") == agent)
    if subscription_id is not None:
        matches = matches.filter(col("subscription_id") == subscription_id)

    detail_columns = (
        "subscription_id",
        "event_type",
        "previous_status",
        "new_status",
        "notes",
        "created_at",
    )
    descending_sort_key = "struct(~unix_micros(created_at) AS time, ~id AS id) AS age"
    numbered = with_running(
        matches.selectExpr("id", "agent_id", *detail_columns, descending_sort_key),
        ["agent_id"],
        ["age"],
        hit_no=row_number(),
    )
    return numbered.select("id", "agent_id", "hit_no", *detail_columns)


def recent_transactions(ledger: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest `limit` ledger rows for each subscription.

    Spark applies the limit in every task before the shuffle, so a hot subscription key does not cause skew.
    """
    recency_window = Window.partitionBy("subscription_id").orderBy(
        desc("processed_at"), desc("id")
    )
    return (
        ledger.withColumn("recency", F.row_number().over(recency_window))
        .filter(col("recency") <= limit)
        .select(
            "subscription_id",
            "recency",
            "id",
            "event_type",
            "status",
            "amount_usd",
            "processed_at",
        )
    )


def attribute_actors(events: DataFrame) -> DataFrame:
    """Return each event's raw actor, actor kind and, for service agents, agent id."""
    return events.select("event_id", event_actor().alias("performed_by")).withColumns(
        {"actor_kind": actor_kind(), "agent_id": agent_id()}
    )


def access_ends(
    subscriptions: DataFrame, audit_trail: DataFrame, as_of: utc.TimestampLike
) -> DataFrame:
    """Return when cancelled subscriptions lose access: the latest cancellation's effective date, else expiry."""
    cancellations = (
        with_payload(
            audit_trail.filter(col("event_type") == CANCELLATION), "effective_date"
        )
        .groupBy("subscription_id")
        .agg(max_by("effective_date", "id").alias("effective_date"))
    )
    ends_at = coalesce("effective_date", "expires_at")
    return (
        subscriptions.filter(col("status") == CANCELLED)
        .withColumnRenamed("id", "subscription_id")
        .join(cancellations, "subscription_id", "left")
        .select(
            "subscription_id",
            "customer_id",
            ends_at.alias("access_ends_at"),
            (ends_at <= utc.timestamp_literal(as_of)).alias("access_ended"),
        )
    )


def refunds_by_agent(
    audit_trail: DataFrame, as_of: utc.TimestampLike, days: int = 30
) -> DataFrame:
    """Count and sum the refunds that each agent initiated in the `days` before `as_of`."""
    is_recent = (
        col("created_at") >= utc.timestamp_literal(as_of, days=-days)
    ) & utc.in_time_range("created_at", None, as_of)
    refunds = audit_trail.filter(
        (col("event_type") == REFUND) & has_agent_id() & is_recent
    )
    return (
        with_payload(refunds, "refund_amount")
        .groupBy(agent_id().alias("agent_id"))
        .agg(
            count("*").alias("refunds"),
            total("refund_amount").alias("refunded_usd"),
            F.max("created_at").alias("last_refund_at"),
        )
    )


def refund_eligibility(
    audit_trail: DataFrame, subscriptions: DataFrame, days: int = 30
) -> DataFrame:
    """Check that agent cancellations within `days` of the subscription start are refundable, as policy requires."""
    cancellations = audit_trail.filter((col("event_type") == CANCELLATION) & is_agent())
    start_times = subscriptions.selectExpr("id AS subscription_id", "started_at")
    eligible_cancellations = lookup_join(
        cancellations, start_times, ["subscription_id"], "inner"
    ).filter(
        col("created_at").between(
            col("started_at"), utc.add_days("started_at", f"{days:d}")
        )
    )
    return with_payload(eligible_cancellations, "refund_eligible").selectExpr(
        "id",
        "subscription_id",
        "started_at",
        "created_at AS cancelled_at",
        "refund_eligible",
        "refund_eligible IS NOT TRUE AS violation",
    )
