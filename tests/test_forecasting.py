"""Tests that models are evaluated on holdout data after their training cutoff, without data leakage."""

from statistics import fmean

import numpy as np
import pytest

from tenure.forecasting.risk import MODEL_QUALITY
from tenure.plans import predictions
from tenure.sources.store import Store
from tests.brute_force.rules import group_by, last_non_null
from tests.tables import assert_same_rows, at, collect_rows, write_tables

CUTOFF = at("2024-12-01")


@pytest.fixture(scope="module")
def without_sequel(large_sample, tmp_path_factory):
    """Return the large sample with holdout audit rows removed and holdout charge outcomes flipped."""
    audit_rows = [
        vars(row) for row in large_sample.lifecycle_events if row.created_at < CUTOFF
    ]
    charges = [
        vars(row)
        | (
            {"succeeded": not row.succeeded}
            if row.charged_at >= at("2025-02-01")
            else {}
        )
        for row in large_sample.billing_charges
        if row.succeeded is not None
    ]
    return write_tables(
        tmp_path_factory.mktemp("past"),
        lifecycle_events=audit_rows,
        billing_charges=charges,
    )


def assert_model_quality(scored, store):
    """Assert that risk scores meet the AUC and calibration thresholds and match the recorded metrics."""
    labels, risks = (np.array([row[index] for row in scored]) for index in (1, 2))
    auc = np.mean(np.sign(np.subtract.outer(risks[labels], risks[~labels])) / 2 + 0.5)
    assert auc >= 0.70 and abs(fmean(risks) - fmean(labels)) <= 0.05
    metrics = dict(collect_rows(store.read(MODEL_QUALITY), "measure", "value"))
    expected = {
        "cases": len(scored),
        "auc": auc,
        "mean_risk": fmean(risks),
        "observed_share": fmean(labels),
    }
    assert metrics == pytest.approx(expected, abs=0.002)


def test_churn_risk(spark, large_sample, without_sequel, store_dir):
    scored = collect_rows(
        predictions.churn_risk(spark, large_sample.folder, store_dir=store_dir)
    )
    assert_model_quality(scored, Store(spark, store_dir))

    audit_rows = sorted(
        large_sample.lifecycle_events, key=lambda row: (row.created_at, row.id)
    )
    churn_events = (
        row for row in audit_rows if row.event_type in ("cancellation", "expiry")
    )
    churned_ids = {
        row.subscription_id
        for row in churn_events
        if CUTOFF <= row.created_at < at("2024-12-31")
    }
    histories = group_by(
        (row for row in audit_rows if row.created_at < CUTOFF),
        lambda row: row.subscription_id,
    )
    active_ids = [
        key
        for key, rows in histories.items()
        if last_non_null(row.new_status for row in rows) == "active"
    ]
    assert_same_rows(
        [row[:2] for row in scored], [(key, key in churned_ids) for key in active_ids]
    )

    rescored = collect_rows(
        predictions.churn_risk(spark, without_sequel.folder), "subscription_id", "risk"
    )
    assert_same_rows(rescored, [row[::2] for row in scored])


def test_charge_failure_risk(spark, large_sample, without_sequel, store_dir):
    scored = collect_rows(
        predictions.charge_failure_risk(spark, large_sample.folder, store_dir=store_dir)
    )
    assert_model_quality(scored, Store(spark, store_dir))

    labelled = (
        r
        for r in large_sample.billing_charges
        if r.charge_kind == "renewal" and r.succeeded is not None
    )
    holdout_labels = [
        (row.charge_id, not row.succeeded)
        for row in labelled
        if row.charged_at >= at("2025-02-01")
    ]
    assert_same_rows([row[:2] for row in scored], holdout_labels)

    rescored = collect_rows(
        predictions.charge_failure_risk(spark, without_sequel.folder),
        "charge_id",
        "risk",
    )
    assert_same_rows(rescored, [row[::2] for row in scored])


def test_renewal_volume(spark, large_sample, without_sequel, store_dir):
    forecast = sorted(
        collect_rows(
            predictions.renewal_volume_forecast(
                spark, large_sample.folder, store_dir=store_dir
            )
        )
    )
    renewal_dates = [
        row.created_at.date()
        for row in large_sample.lifecycle_events
        if row.event_type == "renewal"
    ]
    days = [CUTOFF.date().replace(day=day_of_month) for day_of_month in range(1, 29)]
    assert [row[:2] for row in forecast] == [
        (day, renewal_dates.count(day)) for day in days
    ]

    error = sum(abs(actual - estimate) for _, actual, estimate in forecast) / sum(
        row[1] for row in forecast
    )
    metrics = dict(
        collect_rows(Store(spark, store_dir).read(MODEL_QUALITY), "measure", "value")
    )
    assert error <= 0.20 and metrics["relative_error"] == pytest.approx(error)

    rerun = collect_rows(
        predictions.renewal_volume_forecast(spark, without_sequel.folder),
        "forecast_day",
        "forecast",
    )
    assert_same_rows(rerun, [row[::2] for row in forecast])


@pytest.mark.parametrize(
    ("job", "highest"),
    [
        (predictions.churn_risk, 1),
        (predictions.charge_failure_risk, 1),
        (predictions.renewal_volume_forecast, 100),
    ],
)
def test_predictions_stay_in_range_for_edge_cases_and_cold_start(
    spark, odd, tmp_path, job, highest
):
    cold_start_tables = write_tables(
        tmp_path,
        lifecycle_events=[
            vars(row)
            for row in odd.lifecycle_events
            if row.created_at >= at("2024-11-20")
        ],
        billing_charges=[
            vars(row)
            for row in odd.billing_charges
            if row.charged_at >= at("2025-02-01")
        ],
    )
    for tables in (odd, cold_start_tables):
        estimates = [row[2] for row in collect_rows(job(spark, tables.folder))]
        assert estimates and all(0 <= estimate <= highest for estimate in estimates)
