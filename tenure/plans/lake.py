"""Jobs that export warehouse tables to the data lake and build reports from those exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenure.functions.utc import TimestampLike
from tenure.model.tables import CUSTOMERS, LEDGER, SUBSCRIPTIONS
from tenure.plans.dates import CLOSE_OF_BOOKS
from tenure.reports import mart
from tenure.reports.revenue import monthly_revenue
from tenure.session import run_concurrently
from tenure.sources.exports import read_table
from tenure.sources.lake import (
    LAKE_SUBSCRIPTIONS,
    LAKE_TRANSACTIONS,
    export_customers,
    export_subscriptions,
    export_transactions,
    refresh_transactions,
)
from tenure.sources.store import Store


def export_subscriptions_lake(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Export subscriptions to the lake, partitioned by status, overwriting the previous export."""
    lake = Store(spark, lake_dir)
    with lake.commit() as commit:
        export_subscriptions(commit, read_table(spark, data_dir, SUBSCRIPTIONS))
    return lake.read(LAKE_SUBSCRIPTIONS)


def export_transactions_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    cuts: Sequence[TimestampLike] = ("2024-12-15 12:00",),
) -> DataFrame:
    """Export the ledger to the lake, partitioned by day, in one batch per cutoff in `cuts` plus a final batch."""
    lake = Store(spark, lake_dir)
    for cutoff in (*cuts, None):
        with lake.commit() as commit:
            export_transactions(commit, read_table(spark, data_dir, LEDGER), cutoff)
    return lake.read(LAKE_TRANSACTIONS)


def lake_revenue_report(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the lake exports and use them to report net revenue by month and plan."""
    lake = Store(spark, lake_dir)
    with lake.commit() as commit:
        run_concurrently(
            spark,
            lambda: refresh_transactions(commit, read_table(spark, data_dir, LEDGER)),
            lambda: export_subscriptions(
                commit, read_table(spark, data_dir, SUBSCRIPTIONS)
            ),
        )
    snapshot = lake.snapshot()
    return monthly_revenue(
        snapshot.read(LAKE_TRANSACTIONS), snapshot.read(LAKE_SUBSCRIPTIONS)
    )


def load_reporting_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    mart_dir: str | None = None,
    database: str = "reporting",
    as_of: TimestampLike = CLOSE_OF_BOOKS,
    hot_days: int = 90,
) -> DataFrame:
    """Refresh the lake, load the reporting tables from it and register its cold date partitions."""
    lake = Store(spark, lake_dir)
    with lake.commit() as commit:
        run_concurrently(
            spark,
            lambda: refresh_transactions(commit, read_table(spark, data_dir, LEDGER)),
            lambda: export_subscriptions(
                commit, read_table(spark, data_dir, SUBSCRIPTIONS)
            ),
            lambda: export_customers(commit, read_table(spark, data_dir, CUSTOMERS)),
        )
    mart.load_mart(lake.snapshot(), Store(spark, mart_dir), database, as_of, hot_days)
    return mart.inventory(spark, database)
