"""Jobs that train on historical data, predict outcomes after a cutoff and save evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.forecasting import churn, declines, volume
from tenure.forecasting.risk import MODEL_QUALITY, unpivot_metrics, evaluate_risk_scores
from tenure.functions.utc import TimestampLike
from tenure.model.tables import CHARGES, AUDIT_TRAIL
from tenure.sources.exports import read_feed, read_table
from tenure.sources.scratch import materialize
from tenure.sources.store import Store


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    cut: TimestampLike = "2024-12-01",
    days: int = 30,
) -> DataFrame:
    """Score each active subscription's risk of cancellation or expiry within `days` days after the cutoff."""
    predictions = materialize(
        churn.predict_churn_risk(read_table(spark, data_dir, AUDIT_TRAIL), cut, days)
    )
    _save_model_quality(
        Store(spark, store_dir, data_dir),
        "churn_risk",
        evaluate_risk_scores(predictions, "churned"),
    )
    return predictions


def charge_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    cut: TimestampLike = "2025-02-01",
) -> DataFrame:
    """Score each renewal charge's risk of being declined, so that dunning can start early."""
    predictions = materialize(
        declines.predict_decline_risk(read_feed(spark, data_dir, CHARGES), cut)
    )
    _save_model_quality(
        Store(spark, store_dir, data_dir),
        "charge_failure_risk",
        evaluate_risk_scores(predictions, "declined"),
    )
    return predictions


def renewal_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    cut: TimestampLike = "2024-12-01",
    days: int = 28,
) -> DataFrame:
    """Forecast daily renewal volume after the cutoff, to size the consumer for billing bursts."""
    forecast = volume.forecast_renewals(
        read_table(spark, data_dir, AUDIT_TRAIL), cut, days
    )
    _save_model_quality(
        Store(spark, store_dir, data_dir),
        "renewal_volume_forecast",
        volume.evaluate_forecast(forecast),
    )
    return forecast


def _save_model_quality(store: Store, model_name: str, metrics: DataFrame) -> None:
    with store.commit() as commit:
        commit.upsert(MODEL_QUALITY, unpivot_metrics(metrics, model_name))
