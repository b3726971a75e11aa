"""Churn and churn risk reports: cancellations, expiries and payment retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, when

from tenure.functions import utc
from tenure.functions.business import UNKNOWN, actor_kind, coalesce_unknown
from tenure.model.lifecycle import CANCELLATION, EXPIRY, RENEWAL
from tenure.operators.messages import with_payload


def dunning_cohorts(audit_trail: DataFrame) -> DataFrame:
    """Compute the share of renewals that needed more than one attempt, by week and plan."""
    return (
        with_payload(
            audit_trail.filter(col("event_type") == RENEWAL), "plan", "renewal_attempt"
        )
        .groupBy(
            utc.week_start("created_at").alias("week_start"),
            coalesce_unknown("plan").alias("plan"),
        )
        .agg(
            count("*").alias("renewals"),
            expr("count_if(renewal_attempt > 1) AS retried"),
        )
        .selectExpr("*", "retried / renewals AS retry_share")
    )


def churn_attribution(audit_trail: DataFrame) -> DataFrame:
    """Count cancellations by reason and actor kind, with each group's share of the total."""
    cancellations = audit_trail.filter(col("event_type") == CANCELLATION)
    return (
        with_payload(cancellations, "reason")
        .groupBy(
            coalesce_unknown("reason").alias("reason"), actor_kind().alias("actor_kind")
        )
        .agg(
            count("*").alias("cancellations"),
            count_distinct("subscription_id").alias("subscription_count"),
        )
        .withColumn(
            "share", col("cancellations") / cancellations.select(count("*")).scalar()
        )
    )


def expiry_cohorts(audit_trail: DataFrame) -> DataFrame:
    """Count expired subscriptions by week, plan and cause. Expiry with auto-renew on implies a failed payment."""
    auto_renew = col("auto_renew")
    cause = (
        when(auto_renew, "payment_failed")
        .when(~auto_renew, "chose_not_to_renew")
        .otherwise(UNKNOWN)
    )
    return (
        with_payload(
            audit_trail.filter(col("event_type") == EXPIRY),
            "expired_at",
            "plan",
            "auto_renew",
        )
        .groupBy(
            utc.week_start("coalesce(expired_at, created_at)").alias("week_start"),
            coalesce_unknown("plan").alias("plan"),
            cause.alias("cause"),
        )
        .agg(count_distinct("subscription_id").alias("subscription_count"))
    )
