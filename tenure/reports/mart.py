"""A data mart for dashboards, loaded from the data lake.

Dimensions, recent transactions and daily aggregates are materialized in the mart. Older transactions
stay in the lake and are registered as daily partitions of an external table. A view unions the hot
and cold data, so dashboards can query the full history while only recent data is stored twice.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tenure.functions import utc
from tenure.functions.business import (
    is_settled,
    list_price,
    coalesce_unknown,
    plan_tier,
    total,
)
from tenure.functions.literals import literal_sql
from tenure.model.lifecycle import REFUND
from tenure.model.tables import Table
from tenure.operators.skew import lookup_join
from tenure.session import run_concurrently
from tenure.sources.files import Folder
from tenure.sources.lake import (
    LAKE_CUSTOMERS,
    LAKE_SUBSCRIPTIONS,
    LAKE_TRANSACTIONS,
    exported_days,
)
from tenure.sources.store import Snapshot, Store

# Exclude names and emails because dashboards do not need them.
DIM_CUSTOMER = Table(
    "dim_customer", "customer_id string, country string, created_at timestamp"
)
DIM_SUBSCRIPTION = Table(
    "dim_subscription",
    "subscription_id string, customer_id string, plan string, tier int, list_price_usd decimal(10,2), "
    "amount_usd decimal(10,2), status string, auto_renew boolean, started_at timestamp, "
    "expires_at timestamp, cancelled_at timestamp",
)
HOT_TRANSACTIONS = Table(
    "fact_transaction",
    "id string, subscription_id string, customer_id string, event_type string, status string, "
    "amount_usd decimal(10,2), processed_at timestamp, processed_day date",
)
DAILY_REVENUE = Table(
    "fact_daily_revenue",
    "processed_day date, plan string, transactions bigint, refunds_usd decimal(20,2), net_usd decimal(20,2)",
)
MART_TABLES = (DIM_CUSTOMER, DIM_SUBSCRIPTION, HOT_TRANSACTIONS, DAILY_REVENUE)

COLD_TRANSACTIONS = "cold_transaction"
ALL_TRANSACTIONS = "all_transactions"


def load_mart(
    lake: Snapshot,
    mart: Store,
    database: str,
    as_of: utc.TimestampLike,
    hot_days: int = 90,
) -> None:
    """Reload the mart tables and register them, along with the lake's cold partitions, in a database."""
    first_hot_day = utc.as_utc(as_of).date() - timedelta(days=hot_days)
    transactions = lake.read(LAKE_TRANSACTIONS)
    subscriptions = lake.read(LAKE_SUBSCRIPTIONS).withColumnRenamed(
        "id", "subscription_id"
    )
    table_dfs = {
        DIM_CUSTOMER: lake.read(LAKE_CUSTOMERS).withColumnRenamed("id", "customer_id"),
        DIM_SUBSCRIPTION: subscriptions.withColumns(
            {"tier": plan_tier(), "list_price_usd": list_price()}
        ),
        HOT_TRANSACTIONS: transactions.filter(col("processed_day") >= first_hot_day),
    }
    with mart.commit() as commit:
        run_concurrently(
            mart.spark,
            lambda: commit.replace(
                DAILY_REVENUE, _daily_revenue(transactions, subscriptions)
            ),
            *(partial(commit.replace, table, df) for table, df in table_dfs.items()),
        )
    cold_partitions = {
        day: path
        for day, path in exported_days(lake).items()
        if day < first_hot_day.isoformat()
    }
    _register(mart.snapshot(), _quote_identifier(database), cold_partitions)


def inventory(spark: SparkSession, database: str) -> DataFrame:
    """List each mart table with its type and row count, queried through the catalog."""
    table_types = {table.name: "table" for table in MART_TABLES} | {
        COLD_TRANSACTIONS: "external",
        ALL_TRANSACTIONS: "view",
    }
    row_counts = (
        spark.table(f"{_quote_identifier(database)}.{name}").selectExpr(
            f"'{name}' AS table_name",
            f"'{table_type}' AS kind",
            "count(*) AS row_count",
        )
        for name, table_type in table_types.items()
    )
    return reduce(DataFrame.unionByName, row_counts)


def _daily_revenue(transactions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    plans = subscriptions.select("subscription_id", "plan")
    return (
        lookup_join(transactions.filter(is_settled()), plans, ["subscription_id"])
        .groupBy("processed_day", coalesce_unknown("plan").alias("plan"))
        .agg(
            count("*").alias("transactions"),
            total(expr(f"IF(event_type = '{REFUND}', abs(amount_usd), NULL)")).alias(
                "refunds_usd"
            ),
            total("amount_usd").alias("net_usd"),
        )
    )


def _register(mart: Snapshot, database: str, cold_partitions: dict[str, str]) -> None:
    spark = mart.spark

    def format_location(path: str) -> str:
        return f"LOCATION {literal_sql(path)}"

    def recreate_table(name: str, definition: str) -> None:
        """Create or replace an external table. Dropping it removes only its metadata, not its data files."""
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and holds data of its own")
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} {definition}")

    catalog_dir = Folder(spark, f"{mart.root}/catalog")
    catalog_dir.create()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} {format_location(catalog_dir.qualified())}"
    )
    for table in MART_TABLES:
        recreate_table(
            table.name,
            f"({table.ddl}) USING parquet {format_location(mart.locations(table)[0])}",
        )

    cold_layout = f"USING parquet PARTITIONED BY (processed_day) {format_location(catalog_dir.qualified())}"
    recreate_table(COLD_TRANSACTIONS, f"({LAKE_TRANSACTIONS.ddl}) {cold_layout}")
    if cold_partitions:
        partitions = (
            f"PARTITION (processed_day = '{day}') {format_location(path)}"
            for day, path in cold_partitions.items()
        )
        spark.sql(
            f"ALTER TABLE {database}.{COLD_TRANSACTIONS} ADD {' '.join(partitions)}"
        )

    columns = ", ".join(HOT_TRANSACTIONS.columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{ALL_TRANSACTIONS} AS "
        f"SELECT {columns} FROM {database}.{HOT_TRANSACTIONS.name} "
        f"UNION ALL SELECT {columns} FROM {database}.{COLD_TRANSACTIONS}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
