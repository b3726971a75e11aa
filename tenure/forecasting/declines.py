"""Predict which renewal charges are likely to be declined."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenure.forecasting.risk import with_risk_score
from tenure.functions import utc
from tenure.model.lifecycle import MAX_RENEWAL_ATTEMPTS

_FEATURES = ("payment_method", "attempt", "plan", "price_band")


def predict_decline_risk(charges: DataFrame, cutoff: utc.TimestampLike) -> DataFrame:
    """Score the decline `risk` of renewal charges with a known outcome from `cutoff` on, training on earlier ones."""
    labelled_df = charges.filter(
        "charge_kind = 'renewal' AND succeeded IS NOT NULL"
    ).selectExpr(
        "charge_id",
        "charged_at",
        "NOT succeeded AS declined",
        "payment_method",
        f"least(greatest(attempt, 1), {MAX_RENEWAL_ATTEMPTS}) AS attempt",
        "plan",
        "floor(log10(amount_usd)) AS price_band",
    )
    is_train = utc.in_time_range("charged_at", None, cutoff)
    scored_df = with_risk_score(
        labelled_df.filter(~is_train),
        labelled_df.filter(is_train),
        _FEATURES,
        "declined",
    )
    return scored_df.select("charge_id", "declined", "risk")
