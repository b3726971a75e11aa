"""Sync new and changed warehouse rows to the relational database."""

from __future__ import annotations

from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    unix_micros,
)

from tenure.functions.business import first_failed_check
from tenure.functions.identifiers import row_hash
from tenure.functions.utc import JSON_TIME_OPTIONS
from tenure.model.fields import FieldKind
from tenure.model.tables import (
    CUSTOMERS,
    DEAD_LETTERS,
    LEDGER,
    SUBSCRIPTIONS,
    AUDIT_TRAIL,
    Table,
    WarehouseTable,
)
from tenure.operators.quarantine import quarantine
from tenure.operators.skew import hash_of, is_batch_sized, lookup_join, split_keys
from tenure.sources.scratch import materialize
from tenure.sources.store import Commit, Store

REJECTED = "refused"

# The action taken for each new or changed row in the latest sync.
SYNC_REPORT = Table(
    "sync_report",
    "table_name string, row_key string, action string, changed_columns array<string>",
)

# The report's row key expression for each table, in foreign key order (parents first).
# Rows derived from an event are identified by its idempotency key.
_ROW_KEYS = {
    CUSTOMERS: "id",
    SUBSCRIPTIONS: "id",
    LEDGER: "idempotency_key",
    AUDIT_TRAIL: "get_json_object(event_payload, '$.idempotency_key')",
    DEAD_LETTERS: "id",
}

# The creation timestamp column for tables that do not use `created_at`.
_CREATION_TIMES = {LEDGER: "processed_at"}


class SyncError(RuntimeError):
    """Raised when the rows read back from the database do not match the rows written."""


class Database(Protocol):
    respells_json: bool
    """Whether the database normalizes JSON whitespace and key order."""

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read the table with its declared schema."""

    def extract(self, table: WarehouseTable, *columns: Column) -> DataFrame:
        """Select `id` and the given column expressions from the table."""

    def upsert(self, table: WarehouseTable, df: DataFrame) -> None:
        """Atomically insert or update rows by primary key."""


class FileDatabase:
    """A `Database` backed by a file store, for dry runs and tests."""

    respells_json = False

    def __init__(self, store: Store):
        self._store = store

    def read(self, table: WarehouseTable) -> DataFrame:
        return self._store.read(table)

    def extract(self, table: WarehouseTable, *columns: Column) -> DataFrame:
        return self._store.snapshot().extract(table, *columns)

    def upsert(self, table: WarehouseTable, df: DataFrame) -> None:
        with self._store.commit() as commit:
            commit.upsert(table, df)


def sync_database(commit: Commit, database: Database) -> None:
    """Upsert new and changed warehouse rows into the database and verify the writes.

    Rows that would violate a length or foreign key constraint are quarantined instead.
    Nothing is deleted. Each run recomputes the diff, so an interrupted sync is safe to rerun.
    """
    changes = reduce(
        DataFrame.union,
        [_sync_table(commit.read(table), table, database) for table in _ROW_KEYS],
    )
    commit.replace(SYNC_REPORT, changes)
    named_changes = changes.withColumn(
        "row_name", concat_ws("/", "table_name", "row_key")
    )
    quarantine(commit, named_changes, "database", "row_name", "content")


def _sync_table(
    source: DataFrame, table: WarehouseTable, database: Database
) -> DataFrame:
    compare_exprs = _compared_sql(table, database)
    diff_df = _with_rejection_reason(
        _differing_rows(source, table, database, compare_exprs), table, database
    )

    valid_df = diff_df.filter("refusal IS NULL")
    if not valid_df.isEmpty():
        database.upsert(table, valid_df)
        expected = valid_df.select("id", _content_hash(compare_exprs))
        actual = database.extract(table, _content_hash(compare_exprs))
        if mismatch := expected.join(
            actual.hint("merge"), ["id", "hash"], "left_anti"
        ).first():
            raise SyncError(
                f"The database does not hold row {mismatch.id} of {table.name} as it was written"
            )
    return diff_df.select(
        lit(table.name).alias("table_name"),
        expr(f"coalesce(string({_ROW_KEYS[table]}), string(id)) AS row_key"),
        expr(
            f"CASE WHEN refusal IS NOT NULL THEN '{REJECTED}' WHEN is_new THEN 'insert' ELSE 'update' END AS action"
        ),
        "changed_columns",
        col("refusal").alias("error_reason"),
        to_json(struct(*table.columns), JSON_TIME_OPTIONS).alias("content"),
    )


def _compared_sql(table: WarehouseTable, database: Database) -> dict[str, str]:
    """Map column names to SQL expressions to compare, excluding `id` and the database-managed `updated_at`."""
    compare_exprs = {
        name: name for name in table.columns if name not in ("id", "updated_at")
    }
    json_columns = [
        field.name
        for field in table.fields
        if field.kind is FieldKind.JSON and database.respells_json
    ]
    return compare_exprs | {
        name: f"to_json(try_parse_json({name}))" for name in json_columns
    }


def _content_hash(compare_exprs: dict[str, str]) -> Column:
    return row_hash(*compare_exprs.values()).alias("hash")


def _differing_rows(
    source: DataFrame,
    table: WarehouseTable,
    database: Database,
    compare_exprs: dict[str, str],
) -> DataFrame:
    """Return the source's `_changed_rows`, isolated from later writes to the database.

    Rows are first compared by id and hash only. Most are either unchanged and at or below the database's
    high-water mark (its latest creation time), or new and above it, where a timestamp filter selects them.
    Only the remaining rows need a full comparison. The high-water mark affects performance, never the result.
    """
    created_micros = unix_micros(_CREATION_TIMES.get(table, "created_at"))
    high_water_mark = (
        database.extract(table, created_micros.alias("created"))
        .agg(F.max("created"))
        .first()[0]
    )
    is_newer = (
        lit(True)
        if high_water_mark is None
        else coalesce(created_micros > high_water_mark, lit(False))
    )
    target_hashes = database.extract(
        table, _content_hash(compare_exprs)
    ).withColumnRenamed("hash", "held")
    candidates = (
        source.select("id", _content_hash(compare_exprs), is_newer.alias("is_younger"))
        .join(target_hashes.hint("merge"), "id", "left")
        .filter("IF(is_younger, held IS NOT NULL, NOT hash <=> held)")
    )
    target = database.read(table)
    key_split = split_keys(candidates.select(hash_of(["id"])), ["id"])
    if key_split is None:
        return materialize(_changed_rows(source, target, compare_exprs))
    changed_df = materialize(
        _changed_rows(key_split.picked(source), key_split.picked(target), compare_exprs)
    )
    new_df = key_split.others(source.filter(is_newer))
    return changed_df.unionByName(
        new_df.selectExpr("*", "true AS is_new", "array() AS changed_columns")
    )


def _changed_rows(
    source: DataFrame, target: DataFrame, compare_exprs: dict[str, str]
) -> DataFrame:
    """Return source rows that are missing or different in the target, with `is_new` and `changed_columns`."""
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in compare_exprs.items())
    diff_sql = ", ".join(
        f"IF({sql} <=> held.{name}, NULL, '{name}')"
        for name, sql in sorted(compare_exprs.items())
    )
    return (
        source.join(
            target.selectExpr("id", f"struct({fields_sql}) AS held"), "id", "left"
        )
        .withColumn("is_new", isnull("held"))
        .withColumn(
            "changed_columns",
            expr(f"IF(is_new, array(), array_compact(array({diff_sql})))"),
        )
        .filter("is_new OR size(changed_columns) > 0")
        .drop("held")
    )


def _with_rejection_reason(
    df: DataFrame, table: WarehouseTable, database: Database
) -> DataFrame:
    """Add a `refusal` column with each row's first constraint violation, if any. Parent tables must be synced first."""
    constraints = {
        f"{field.name} is too long": f"coalesce(length({field.name}), 0) <= {field.max_length}"
        for field in table.fields
        if field.max_length
    }
    flagged_df = df
    for foreign_key, parent in table.parents:
        parent_keys = database.extract(parent).withColumnRenamed("id", foreign_key)
        missing_keys = materialize(
            df.select(foreign_key)
            .distinct()
            .join(parent_keys.hint("merge"), foreign_key, "left_anti")
        )
        missing_keys = missing_keys.withColumn(f"lacks_{foreign_key}", lit(True))
        if is_batch_sized(missing_keys):
            flagged_df = flagged_df.join(broadcast(missing_keys), foreign_key, "left")
        else:
            flagged_df = lookup_join(flagged_df, missing_keys, [foreign_key])
        constraints[f"{foreign_key} is not in {parent.name}"] = (
            f"{foreign_key} IS NOT NULL AND lacks_{foreign_key} IS NULL"
        )
    return flagged_df.withColumn("refusal", first_failed_check(constraints))
