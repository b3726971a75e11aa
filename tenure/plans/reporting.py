"""Warehouse reports. The first four are also registered as `v_<name>` temporary views for SQL users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenure.functions.utc import TimestampLike
from tenure.model.lifecycle import ACTIVE
from tenure.model.tables import (
    CHARGES,
    CUSTOMERS,
    DEAD_LETTERS,
    LEDGER,
    OUTBOX,
    SERVICE_REQUESTS,
    SUBSCRIPTIONS,
    AUDIT_TRAIL,
)
from tenure.plans.dates import CLOSE_OF_BOOKS, END_OF_QUARTER, REPORT_YEAR
from tenure.reports import (
    churn,
    dunning,
    protection,
    recognition,
    revenue,
    support,
    timeline,
    views,
)
from tenure.sources.exports import read_feed, read_table, read_tables


def subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription with its customer, audit event count and latest event timestamp."""
    summary = views.subscription_summary(
        *read_tables(spark, data_dir, SUBSCRIPTIONS, CUSTOMERS, AUDIT_TRAIL)
    )
    return _as_view(summary, "v_subscription_summary")


def expiring_soon(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike = CLOSE_OF_BOOKS,
    days: int = 7,
) -> DataFrame:
    """Return active subscriptions that expire within `days` days after `as_of`."""
    return _as_view(
        views.expiring_soon(read_table(spark, data_dir, SUBSCRIPTIONS), as_of, days),
        "v_expiring_soon",
    )


def dlq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unresolved and resolved dead letters per topic."""
    return _as_view(
        views.dlq_summary(read_table(spark, data_dir, DEAD_LETTERS)), "v_dlq_summary"
    )


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly recurring revenue (MRR) from active subscriptions per plan."""
    return _as_view(
        views.revenue_by_plan(read_table(spark, data_dir, SUBSCRIPTIONS)),
        "v_revenue_by_plan",
    )


def subscription_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full subscription and customer details for each subscription referenced by a service request."""
    return support.subscription_detail(
        *read_tables(spark, data_dir, SUBSCRIPTIONS, CUSTOMERS, SERVICE_REQUESTS)
    )


def list_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: str | None = None,
    statuses: Sequence[str] = (ACTIVE,),
    plans: Sequence[str] = ("premium", "enterprise"),
    expires_from: TimestampLike | None = CLOSE_OF_BOOKS,
    expires_before: TimestampLike | None = END_OF_QUARTER,
    page_size: int = 50,
) -> DataFrame:
    """List subscriptions matching the filters, with stable pagination by id."""
    matches = support.filter_subscriptions(
        read_table(spark, data_dir, SUBSCRIPTIONS),
        customer_id,
        statuses,
        plans,
        expires_from,
        expires_before,
    )
    return support.paginate_subscriptions(matches, page_size)


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's event history with sequence numbers and validity intervals."""
    return support.subscription_history(read_table(spark, data_dir, AUDIT_TRAIL))


def audit_search(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str | None = None,
    subscription_id: str | None = None,
    start: TimestampLike | None = "2024-10-01",
    end: TimestampLike | None = CLOSE_OF_BOOKS,
) -> DataFrame:
    """Search service agent actions by agent, subscription and date range, newest first."""
    return support.audit_search(
        read_table(spark, data_dir, AUDIT_TRAIL), agent, subscription_id, start, end
    )


def recent_transactions(
    spark: SparkSession, data_dir: str, *, latest: int = 5
) -> DataFrame:
    """Return the latest ledger rows for each subscription."""
    return support.recent_transactions(read_table(spark, data_dir, LEDGER), latest)


def attribute_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actor, actor type and service agent id for each outbox event."""
    return support.attribute_actors(read_feed(spark, data_dir, OUTBOX))


def end_cancelled_access(
    spark: SparkSession, data_dir: str, *, as_of: TimestampLike = CLOSE_OF_BOOKS
) -> DataFrame:
    """Compute when access ends for each cancelled subscription, which may be well after cancellation."""
    return support.access_ends(
        *read_tables(spark, data_dir, SUBSCRIPTIONS, AUDIT_TRAIL), as_of
    )


def refunds_by_agent(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike = CLOSE_OF_BOOKS,
    days: int = 30,
) -> DataFrame:
    """Count and sum recent refunds by the service agent who initiated them."""
    return support.refunds_by_agent(
        read_table(spark, data_dir, AUDIT_TRAIL), as_of, days
    )


def refund_eligibility(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Check the policy that early cancellations by customer service are always refundable."""
    return support.refund_eligibility(
        *read_tables(spark, data_dir, AUDIT_TRAIL, SUBSCRIPTIONS), days
    )


def enrich_plan_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each subscription with its tier, list price and the difference from the price paid."""
    return revenue.enrich_plan_price(read_table(spark, data_dir, SUBSCRIPTIONS))


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upgrades and downgrades between each subscription's consecutive charges."""
    return revenue.plan_changes(read_table(spark, data_dir, AUDIT_TRAIL))


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activations and net revenue by acquisition channel."""
    return revenue.revenue_by_source(*read_tables(spark, data_dir, AUDIT_TRAIL, LEDGER))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subscriptions, recurring revenue, charges and refunds per customer."""
    return revenue.customer_value(
        *read_tables(spark, data_dir, CUSTOMERS, SUBSCRIPTIONS, LEDGER)
    )


def revenue_recognition(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Allocate each charge over its service period and report monthly billed, refunded, earned and deferred revenue."""
    return recognition.revenue_recognition(
        read_table(spark, data_dir, AUDIT_TRAIL), year
    )


def paying_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying customers per day and over a trailing 30-day window."""
    return revenue.paying_customers(read_table(spark, data_dir, LEDGER))


def dunning_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of renewals that needed a retry, by week and plan."""
    return churn.dunning_cohorts(read_table(spark, data_dir, AUDIT_TRAIL))


def dunning_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recovery of declined renewals by retry attempt and payment method."""
    return dunning.dunning_recovery(read_feed(spark, data_dir, CHARGES))


def churn_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations by reason and actor type."""
    return churn.churn_attribution(read_table(spark, data_dir, AUDIT_TRAIL))


def expiry_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group expired subscriptions into weekly cohorts, split by voluntary non-renewal and payment failure."""
    return churn.expiry_cohorts(read_table(spark, data_dir, AUDIT_TRAIL))


def subscriptions_as_of(
    spark: SparkSession, data_dir: str, *, as_of: TimestampLike = "2024-07-01"
) -> DataFrame:
    """Rebuild a point-in-time snapshot of all subscriptions from the audit trail, for dispute resolution."""
    return timeline.subscriptions_as_of(read_table(spark, data_dir, AUDIT_TRAIL), as_of)


def protection_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's access periods across all subscriptions, and the gaps between them."""
    return protection.protection_periods(read_table(spark, data_dir, AUDIT_TRAIL))


def daily_status_counts(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count subscriptions by end-of-day status for each day of `year`."""
    return timeline.daily_status_counts(read_table(spark, data_dir, AUDIT_TRAIL), year)


def mrr_movements(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Break down monthly MRR changes into new, reactivation, expansion, contraction and churn."""
    return timeline.mrr_movements(read_table(spark, data_dir, AUDIT_TRAIL), year)


def cohort_retention(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the retention rate of each start-month cohort at each subsequent month end."""
    return timeline.cohort_retention(
        *read_tables(spark, data_dir, SUBSCRIPTIONS, AUDIT_TRAIL), year
    )


def status_forecast(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, months: int = 24
) -> DataFrame:
    """Forecast the subscriber base from the monthly status transitions observed in `year`."""
    return timeline.status_forecast(
        *read_tables(spark, data_dir, AUDIT_TRAIL, SUBSCRIPTIONS), year, months
    )


def _as_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
