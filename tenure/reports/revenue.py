"""Revenue reports by price, channel, customer and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    hll_sketch_agg,
    isnotnull,
    min_by,
    when,
)

from tenure.functions import utc
from tenure.functions.business import (
    TOTAL_TYPE,
    is_charge,
    is_settled,
    list_price,
    coalesce_unknown,
    coalesce_zero,
    plan_tier,
    total,
)
from tenure.model.lifecycle import ACTIVE, CHARGE_TYPES, NEW_SUBSCRIPTION, REFUND
from tenure.operators.messages import with_payload
from tenure.operators.ordered import lag, with_running
from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

# 2^14 registers per sketch, for a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def enrich_plan_price(subscriptions: DataFrame) -> DataFrame:
    """Return each subscription's tier, list price and discount, which are null for an unlisted plan."""
    return subscriptions.select(
        "id",
        "plan",
        "amount_usd",
        plan_tier().alias("tier"),
        list_price().alias("list_price_usd"),
        (list_price() - col("amount_usd")).cast(TOTAL_TYPE).alias("discount_usd"),
    )


def plan_changes(audit_trail: DataFrame) -> DataFrame:
    """Find charges whose plan differs from that of the subscription's previous charge."""
    charge_events = with_payload(
        audit_trail.filter(col("event_type").isin(*CHARGE_TYPES)), "plan"
    )
    charges = materialize(
        charge_events.selectExpr(
            "id", "subscription_id", "plan AS to_plan", "created_at"
        )
    )
    with_previous_plan = with_running(
        charges.filter("to_plan IS NOT NULL"),
        ["subscription_id"],
        ["id"],
        from_plan=lag("to_plan"),
    )
    direction = when(
        plan_tier("to_plan") > plan_tier("from_plan"), "upgrade"
    ).otherwise("downgrade")
    return with_previous_plan.filter("from_plan != to_plan").select(
        "id",
        "subscription_id",
        "from_plan",
        "to_plan",
        direction.alias("direction"),
        col("created_at").alias("changed_at"),
    )


def revenue_by_source(audit_trail: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate activations and settled revenue by the channel of each subscription's first purchase."""
    channels = (
        with_payload(
            audit_trail.filter(col("event_type") == NEW_SUBSCRIPTION), "source"
        )
        .groupBy("subscription_id")
        .agg(min_by("source", "id").alias("source"), F.min("id").alias("purchase_id"))
    )
    revenue = (
        ledger.filter(is_settled())
        .groupBy("subscription_id")
        .agg(F.sum("amount_usd").alias("net"))
    )
    return (
        channels.join(revenue, "subscription_id", "full")
        .groupBy(coalesce_unknown("source").alias("source"))
        .agg(
            count("purchase_id").alias("activations"),
            total("net").alias("net_revenue_usd"),
        )
    )


def customer_value(
    customers: DataFrame, subscriptions: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Summarize each customer's subscription counts, recurring revenue, and lifetime charges and refunds."""
    amount = col("amount_usd")
    event_type = col("event_type")
    is_active = col("status") == ACTIVE
    subscription_totals = subscriptions.groupBy("customer_id").agg(
        count("*").alias("held"),
        count_if(is_active).alias("active"),
        F.sum(when(is_active, amount)).alias("recurring"),
    )
    payment_totals = (
        ledger.filter(is_settled())
        .groupBy("customer_id")
        .agg(
            F.sum(when(event_type.isin(*CHARGE_TYPES), amount)).alias("charged"),
            F.sum(when(event_type == REFUND, F.abs(amount))).alias("refunded"),
            F.max("processed_at").alias("last_activity_at"),
        )
    )
    return (
        customers.selectExpr("id AS customer_id", "country")
        .join(subscription_totals, "customer_id", "left")
        .join(payment_totals, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            expr("coalesce(held, 0) AS subscription_count"),
            expr("coalesce(active, 0) AS active_count"),
            coalesce_zero("recurring").alias("mrr_usd"),
            coalesce_zero("charged").alias("charged_usd"),
            coalesce_zero("refunded").alias("refunded_usd"),
            (coalesce_zero("charged") - coalesce_zero("refunded"))
            .cast(TOTAL_TYPE)
            .alias("net_usd"),
            "last_activity_at",
        )
    )


def subscription_balances(
    subscriptions: DataFrame, audit_trail: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each subscription with its audit event count and settled balance."""
    subscription_key = col("subscription_id").alias("id")
    event_counts = audit_trail.groupBy(subscription_key).agg(count("*").alias("events"))
    balances = (
        ledger.filter(is_settled())
        .groupBy(subscription_key)
        .agg(F.sum("amount_usd").alias("net"))
    )
    return (
        subscriptions.join(event_counts, "id", "left")
        .join(balances, "id", "left")
        .select(
            "id",
            "plan",
            "status",
            "expires_at",
            "amount_usd",
            expr("coalesce(events, 0) AS event_count"),
            coalesce_zero("net").alias("net_usd"),
        )
    )


def monthly_revenue(ledger: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Roll up settled revenue at three grains: month and plan, month, and grand total."""
    settled = ledger.filter(is_settled() & isnotnull("amount_usd"))
    plans = subscriptions.selectExpr("id AS subscription_id", "plan")
    transactions = lookup_join(settled, plans, ["subscription_id"]).select(
        utc.month_start("processed_at").alias("month_start"),
        coalesce_unknown("plan").alias("plan"),
        "customer_id",
        "amount_usd",
    )
    # A rollup of empty input has no grand total. An all-null row forces one without affecting the aggregates.
    placeholder_row = ledger.sparkSession.range(1, numPartitions=1).select()
    grain = "CASE grouping_id() WHEN 0 THEN 'plan' WHEN 1 THEN 'month' ELSE 'total' END"
    return (
        transactions.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("month_start", "plan")
        .agg(
            expr(grain).alias("grain"),
            count("amount_usd").alias("txn_count"),
            total("amount_usd").alias("net_usd"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .filter("txn_count > 0 OR grain = 'total'")
        .select(
            "grain", "month_start", "plan", "txn_count", "net_usd", "customer_count"
        )
    )


def paying_customers(ledger: DataFrame) -> DataFrame:
    """Estimate distinct paying customers for each day and its trailing 30-day window.

    The ledger is pre-aggregated to one HyperLogLog sketch per day, so only the sketches are merged 30 times.
    """
    daily_sketches = (
        ledger.filter(is_charge())
        .groupBy(utc.day("processed_at").alias("day"))
        .agg(
            count("*").alias("charges"),
            hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*",
            "hll_sketch_estimate(sketch) AS customers",
            "explode(sequence(0, 29)) AS age",
        )
        .groupBy(date_add("day", "age").alias("charge_day"))
        .agg(
            expr("max(charges) FILTER (WHERE age = 0) AS charges"),
            expr("max(customers) FILTER (WHERE age = 0) AS customers_1d"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers_30d"),
        )
        .filter("charges IS NOT NULL")
    )
