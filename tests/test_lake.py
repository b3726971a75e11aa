"""Tests for data lake exports and the reporting warehouse."""

from collections import Counter
from pathlib import Path

import pytest

from tenure.plans import lake
from tenure.sources.lake import exported_days
from tenure.sources.store import Store
from tests.rows import subscription, subscription_id
from tests.tables import assert_same_rows, at, collect_rows, write_tables


def test_reexport_removes_stale_subscriptions(spark, tmp_path, store_dir):
    for status in ("active", "expired"):
        tables = write_tables(
            tmp_path / status, subscriptions=[subscription(1, status)]
        )
        exported_df = lake.export_subscriptions_lake(
            spark, tables.folder, lake_dir=store_dir
        )
    assert collect_rows(exported_df, "id", "status") == [
        (subscription_id(1), "expired")
    ]
    assert [Path(file).parent.name for file in exported_df.inputFiles()] == [
        "status=expired"
    ]


@pytest.mark.parametrize(
    "cuts",
    [
        ["2024-01-01", "2024-12-01 01:00", "2024-12-01 01:00"],
        ["2024-12-15", "2024-12-01"],
    ],
)
def test_incremental_ledger_export_is_independent_of_batch_cutoffs(spark, odd, cuts):
    exported_df = lake.export_transactions_lake(spark, odd.folder, cuts=cuts)
    assert_same_rows(exported_df, odd.sql_result("export_transactions_lake"))


def test_rerun_rewrites_only_latest_day_partition(spark, odd, store_dir):
    day_dirs = []
    for _ in range(2):
        lake.export_transactions_lake(spark, odd.folder, lake_dir=store_dir, cuts=[])
        day_dirs.append(exported_days(Store(spark, store_dir).snapshot()))
    assert day_dirs[0].keys() == day_dirs[1].keys()
    assert [day for day in day_dirs[0] if day_dirs[0][day] != day_dirs[1][day]] == [
        max(day_dirs[0])
    ]


def test_union_of_hot_and_cold_tiers_matches_ledger(spark, odd, tmp_path):
    options = {
        "lake_dir": str(tmp_path / "lake"),
        "mart_dir": str(tmp_path / "mart"),
        "database": "dashboards",
    }
    lake.load_reporting_warehouse(spark, odd.folder, **options)
    inventory_df = lake.load_reporting_warehouse(
        spark, odd.folder, hot_days=20, **options
    )

    counts = dict(collect_rows(inventory_df, "table_name", "row_count"))
    cold_count = sum(row.processed_at < at("2024-12-12") for row in odd.txn_ledger)
    assert (counts["cold_transaction"], counts["fact_transaction"]) == (
        cold_count,
        len(odd.txn_ledger) - cold_count,
    )
    assert (counts["dim_customer"], counts["dim_subscription"]) == (
        len(odd.customers),
        len(odd.subscriptions),
    )
    assert all(
        "/lake/" in file
        for file in spark.table("dashboards.cold_transaction").inputFiles()
    )
    all_transactions = collect_rows(
        spark.table("dashboards.all_transactions"), "id", "amount_usd"
    )
    assert_same_rows(
        all_transactions, [(row.id, row.amount_usd) for row in odd.txn_ledger]
    )

    net_revenue_by_day = Counter()
    for row in odd.txn_ledger:
        if row.status in ("success", "refunded"):
            net_revenue_by_day[row.processed_at.date()] += row.amount_usd or 0
    daily_revenue_df = spark.sql(
        "SELECT processed_day, sum(net_usd) FROM dashboards.fact_daily_revenue GROUP BY 1"
    )
    assert_same_rows(daily_revenue_df, net_revenue_by_day.items())
