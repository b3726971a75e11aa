"""Warehouse exports to a data lake, for queries that should not touch the live tables.

The lake is a `Store` with Hive-style partitions. Exports are atomic, so a failed run cannot hide
existing date partitions or cause the next run to resume from the wrong date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tenure.functions import utc
from tenure.functions.identifiers import row_hash
from tenure.model.tables import CUSTOMERS, LEDGER, SUBSCRIPTIONS, Table
from tenure.sources.files import input_bytes
from tenure.sources.store import Commit, Snapshot, parse_partition_value

LAKE_CUSTOMERS = Table("lake_customers", CUSTOMERS.ddl, key=("id",))
LAKE_SUBSCRIPTIONS = Table(
    "lake_subscriptions", SUBSCRIPTIONS.ddl, key=("id",), split_by="status"
)
LAKE_TRANSACTIONS = Table(
    "lake_transactions",
    f"{LEDGER.ddl}, processed_day date",
    key=("id",),
    split_by="processed_day",
)

_SMALL_LEDGER_BYTES = 128 * 2**20


def export_customers(lake: Commit, customers: DataFrame) -> None:
    lake.replace(LAKE_CUSTOMERS, customers)


def export_subscriptions(lake: Commit, subscriptions: DataFrame) -> None:
    """Overwrite the subscriptions export. `status` has low cardinality, so the write needs no shuffle."""
    lake.replace(LAKE_SUBSCRIPTIONS, subscriptions)


def export_transactions(
    lake: Commit, ledger: DataFrame, until: utc.TimestampLike | None = None
) -> None:
    """Incrementally export ledger rows from the start of the last exported day, which may be incomplete.

    Earlier partitions are neither read nor written. This is a no-op if the lake already has rows
    at or after `until`.
    """
    resume_day = max(exported_days(lake), default=None)
    if resume_day and until is not None:
        last_partition_df = lake.read(LAKE_TRANSACTIONS).filter(
            col("processed_day") == resume_day
        )
        if not last_partition_df.filter(
            utc.in_time_range("processed_at", until, None)
        ).isEmpty():
            return
    export_df = _with_processed_day(
        ledger.filter(utc.in_time_range("processed_at", resume_day, until))
    )
    lake.replace_splits(
        LAKE_TRANSACTIONS, _repartition_by_day(export_df), lambda day: day >= resume_day
    )


def refresh_transactions(lake: Commit, ledger: DataFrame) -> None:
    """Sync the lake with the ledger, overwriting only partitions whose row count or checksum differs.

    Late and redriven events are recorded under the day they occurred, so they can land in old
    partitions that an incremental export never revisits.
    """
    if not exported_days(lake):
        export_transactions(lake, ledger)
        return
    exported_df = lake.read(LAKE_TRANSACTIONS).withColumn("side", lit(-1))
    combined_df = (
        _with_processed_day(ledger).withColumn("side", lit(1)).unionByName(exported_df)
    )
    checksum_diff = F.sum(row_hash(*LEDGER.columns).cast("decimal(20,0)") * col("side"))
    diff_df = combined_df.groupBy("processed_day").agg(
        F.sum("side").alias("rows"), checksum_diff.alias("checksum")
    )
    mismatched_df = diff_df.filter("rows != 0 OR checksum != 0").selectExpr(
        "string(processed_day)"
    )
    stale_days = {day for (day,) in mismatched_df.collect()}
    if stale_days:
        export_df = _with_processed_day(ledger).filter(
            col("processed_day").cast("string").isin(*stale_days)
        )
        lake.replace_splits(
            LAKE_TRANSACTIONS, _repartition_by_day(export_df), stale_days.__contains__
        )


def exported_days(lake: Snapshot) -> dict[str, str]:
    """Return the partition path of each exported ledger day, keyed by ISO date."""
    return {
        parse_partition_value(location): location
        for location in lake.locations(LAKE_TRANSACTIONS)
    }


def _with_processed_day(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("processed_day", utc.day("processed_at"))


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Repartition by day to limit the number of output files. The rebalance hint also splits skewed days,
    but is skipped for a small ledger, where it would make a single task write every partition.
    """
    if input_bytes(df) > _SMALL_LEDGER_BYTES:
        return df.hint("rebalance", "processed_day")
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "processed_day"
    )
