"""Jobs that load, update and validate the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.functions.utc import TimestampLike
from tenure.model.tables import (
    CHARGES,
    CUSTOMERS,
    DEAD_LETTERS,
    LEDGER,
    ROW_CHANGES,
    STAGED_ROWS,
    SUBSCRIPTIONS,
    TOPIC_RECORDS,
    AUDIT_TRAIL,
    WAREHOUSE_TABLES,
    WarehouseTable,
)
from tenure.operators import (
    billing,
    constraints,
    coverage,
    integrity,
    loading,
    log_audit,
    patches,
)
from tenure.plans.dates import CORRECTION_DAY, LOAD_DAY
from tenure.sources.exports import read_feed, read_table, read_tables
from tenure.sources.store import Store


def load_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: TimestampLike = LOAD_DAY,
) -> DataFrame:
    """Load staged rows into the five tables, applying defaults and enforcing column and key constraints."""
    store = Store(spark, store_dir, data_dir)
    with store.commit() as commit:
        loading.load_staged_rows(commit, read_table(spark, data_dir, STAGED_ROWS), now)
    return store.read(loading.LOAD_OUTCOMES)


def apply_table_defaults(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = SUBSCRIPTIONS.name,
    now: TimestampLike = LOAD_DAY,
) -> DataFrame:
    """Cast one table's staged rows to its schema and fill omitted columns with their defaults."""
    target_table = {candidate.name: candidate for candidate in WAREHOUSE_TABLES}[table]
    warehouse = Store(spark, seed_dir=data_dir).snapshot()
    return constraints.apply_defaults(
        read_table(spark, data_dir, STAGED_ROWS), target_table, now, warehouse
    )


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: TimestampLike = CORRECTION_DAY,
) -> DataFrame:
    """Upsert partial customer records and refresh updated_at."""
    return _apply_changes(Store(spark, store_dir, data_dir), data_dir, CUSTOMERS, now)


def update_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: TimestampLike = CORRECTION_DAY,
) -> DataFrame:
    """Apply typed updates to existing subscriptions and refresh updated_at."""
    return _apply_changes(
        Store(spark, store_dir, data_dir), data_dir, SUBSCRIPTIONS, now
    )


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every not-null, type, enum, length and range violation in the staged rows."""
    return constraints.column_violations(read_table(spark, data_dir, STAGED_ROWS))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, emails and idempotency keys that loading the staged rows would duplicate."""
    existing_tables = _by_table(spark, data_dir, *WAREHOUSE_TABLES)
    return constraints.key_collisions(
        read_table(spark, data_dir, STAGED_ROWS), existing_tables
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows for all five foreign keys."""
    return integrity.find_orphans(
        _by_table(spark, data_dir, CUSTOMERS, SUBSCRIPTIONS, LEDGER, AUDIT_TRAIL)
    )


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate customers, subscriptions and the ledger against the eight business rules."""
    return integrity.business_rule_violations(
        _by_table(spark, data_dir, *integrity.BUSINESS_RULES)
    )


def check_audit_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing events, invalid transitions and incorrect resulting statuses in the audit trail."""
    return integrity.audit_chain_breaks(read_table(spark, data_dir, AUDIT_TRAIL))


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions whose stored state, audit trail and ledger are inconsistent."""
    return integrity.warehouse_mismatches(
        *read_tables(spark, data_dir, SUBSCRIPTIONS, AUDIT_TRAIL, LEDGER)
    )


def reconcile_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their charges, and flag missing charges, amount mismatches and over-refunds."""
    return integrity.reconcile_refunds(
        *read_tables(spark, data_dir, AUDIT_TRAIL, LEDGER)
    )


def reconcile_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every consumed record against the ledger and the dead-letter table."""
    return log_audit.reconcile_event_log(
        *read_tables(spark, data_dir, TOPIC_RECORDS, LEDGER, DEAD_LETTERS)
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct operations that share an idempotency key, and the amounts that deduplication would drop."""
    return log_audit.key_collisions(read_table(spark, data_dir, TOPIC_RECORDS))


def double_charges(
    spark: SparkSession, data_dir: str, *, minutes: int = 60, pooled_from: int = 10
) -> DataFrame:
    """Find customers with duplicate charges so that they can be refunded."""
    return billing.double_charges(
        read_feed(spark, data_dir, CHARGES), minutes, pooled_from
    )


def expiry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each subscription's expiry dates to find its continuous coverage periods."""
    return coverage.expiry_chains(read_table(spark, data_dir, AUDIT_TRAIL))


def _apply_changes(
    store: Store, data_dir: str, table: WarehouseTable, now: TimestampLike
) -> DataFrame:
    with store.commit() as commit:
        patches.apply_changes(
            commit, table, read_feed(store.spark, data_dir, ROW_CHANGES), now
        )
    return store.read(table)


def _by_table(
    spark: SparkSession, data_dir: str, *tables: WarehouseTable
) -> dict[WarehouseTable, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in tables}
