"""Predict which active subscriptions will be cancelled or expire."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tenure.forecasting.risk import with_risk_score
from tenure.forecasting.states import IS_CHURN, build_active_snapshots
from tenure.functions import utc
from tenure.sources.scratch import materialize


def predict_churn_risk(
    audit_log: DataFrame, cutoff: utc.TimestampLike, horizon_days: int = 30
) -> DataFrame:
    """Return the churn `risk` and actual outcome within the horizon for each subscription active at `cutoff`.

    The model uses all rows before `cutoff`. Most churn happens at the end of a term, so the main
    features are crossed with whether the term ends within the horizon.
    """
    snapshots = materialize(build_active_snapshots(audit_log, cutoff, horizon_days))
    days_to_expiry = (
        f"(unix_micros(expiry) - unix_micros(as_of)) / {utc.MICROS_PER_DAY}"
    )
    term_bucket = f"""CASE
        WHEN expiry IS NULL THEN 'unknown'
        WHEN {days_to_expiry} < -7 THEN 'overdue'
        WHEN {days_to_expiry} < 0 THEN 'in grace'
        WHEN {days_to_expiry} < {horizon_days - 3} THEN 'ending'
        WHEN {days_to_expiry} < {horizon_days} THEN 'ending late'
        ELSE 'running' END"""
    feature_exprs = {
        "term": term_bucket,
        "term_and_auto_renew": f"concat_ws('/', {term_bucket}, string(auto_renew))",
        "term_and_loyalty": f"concat_ws('/', {term_bucket}, string(least(renewals, 4)))",
        "plan": "plan",
        "source": "source",
        "was_refunded": "refunds > 0",
        "lapsed_before": "lapses > 0",
    }
    features_df = snapshots.withColumns(
        {name: expr(sql) for name, sql in feature_exprs.items()}
    )
    current_df = features_df.filter("periods_ago = 0")
    train_df = features_df.filter("periods_ago > 0")
    scored_df = with_risk_score(current_df, train_df, list(feature_exprs), "churned")

    in_horizon = utc.in_time_range(
        "created_at", cutoff, utc.as_utc(cutoff) + timedelta(days=horizon_days)
    )
    churned = (
        audit_log.filter(in_horizon)
        .filter(IS_CHURN)
        .selectExpr("subscription_id", "true AS has_left")
        .distinct()
    )
    return scored_df.join(churned, "subscription_id", "left").selectExpr(
        "subscription_id", "has_left IS NOT NULL AS churned", "risk"
    )
