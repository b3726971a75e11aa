"""Loading staged rows into the warehouse with all of its constraints enforced."""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from tenure.functions import utc
from tenure.functions.identifiers import normalize_uuid_sql
from tenure.model.fields import Field, FieldKind
from tenure.model.tables import STAGED_ROWS, WAREHOUSE_TABLES, Table, WarehouseTable
from tenure.operators.constraints import (
    KEY_COLUMNS,
    apply_defaults,
    check_staged_rows,
    staged_keys,
    staged_value_sql,
    stored_keys,
    violations_text,
)
from tenure.operators.quarantine import quarantine
from tenure.operators.skew import lookup_join
from tenure.session import run_concurrently
from tenure.sources.scratch import materialize
from tenure.sources.store import Commit

LOAD_OUTCOMES = Table(
    "load_outcomes",
    "stage_id bigint, target_table string, outcome string",
    key=("stage_id",),
)

_FOREIGN_KEYS = list(
    dict.fromkeys(column for table in WAREHOUSE_TABLES for column, _ in table.parents)
)


def load_staged_rows(
    commit: Commit, staged_df: DataFrame, now: utc.TimestampLike
) -> None:
    """Append valid rows to their target tables and quarantine the rest.

    Each row's outcome is recorded: bad_row, orphan, duplicate or loaded. Rows that already have
    an outcome are skipped, so reruns are idempotent.
    """
    unprocessed_df = staged_df.join(commit.read(LOAD_OUTCOMES), "stage_id", "left_anti")
    checked_df = materialize(
        check_staged_rows(unprocessed_df).select(
            *STAGED_ROWS.columns,
            violations_text().alias("error_reason"),
            staged_keys().alias("keys"),
            *(
                expr(staged_value_sql(Field(name, FieldKind.UUID))).alias(name)
                for name in ("id", *_FOREIGN_KEYS)
            ),
        )
    )
    outcomes_df = _assign_outcomes(commit, checked_df)
    valid_df = outcomes_df.filter("outcome = 'loaded'")

    def append_to_table(table: WarehouseTable) -> None:
        commit.append(table, apply_defaults(valid_df, table, now, commit))

    run_concurrently(
        commit.spark,
        *(partial(append_to_table, table) for table in WAREHOUSE_TABLES),
        lambda: commit.append(LOAD_OUTCOMES, outcomes_df),
        lambda: quarantine(
            commit, outcomes_df, STAGED_ROWS.name, "stage_id", "row_json"
        ),
    )


def _assign_outcomes(commit: Commit, checked_df: DataFrame) -> DataFrame:
    """Add `outcome`, processing tables in dependency order and batching those with the same parents."""
    tables_by_parents = defaultdict(list)
    for table in WAREHOUSE_TABLES:
        tables_by_parents[table.parents].append(table)

    outcome_dfs = [
        checked_df.filter("error_reason IS NOT NULL").withColumn(
            "outcome", lit("bad_row")
        )
    ]
    ids_by_table: dict[WarehouseTable, DataFrame] = {}
    for parents, tables in tables_by_parents.items():
        batch_df = checked_df.filter(
            isnull("error_reason") & col("target_table").isin([t.name for t in tables])
        )
        for column, parent in parents:
            batch_df = _reject_orphans(batch_df, column, ids_by_table[parent])
        stored_dfs = {table: _normalize_ids(commit.read(table)) for table in tables}
        batch_outcomes_df = materialize(
            _reject_duplicates(batch_df, stored_keys(stored_dfs))
        )
        outcome_dfs.append(batch_outcomes_df)
        for table in tables:
            accepted_df = batch_outcomes_df.filter(
                f"outcome = 'loaded' AND target_table = '{table.name}' AND id IS NOT NULL"
            )
            ids_by_table[table] = (
                stored_dfs[table]
                .select("id")
                .union(accepted_df.select("id"))
                .distinct()
            )
    return reduce(DataFrame.unionByName, outcome_dfs)


def _normalize_ids(stored_df: DataFrame) -> DataFrame:
    """Cast ids to strings and normalize UUIDs to match staged rows. This may produce duplicate ids."""
    return stored_df.withColumn(
        "id", expr(f"coalesce({normalize_uuid_sql('string(id)')}, string(id))")
    )


def _reject_orphans(
    df: DataFrame, foreign_key: str, parent_ids_df: DataFrame
) -> DataFrame:
    joined_df = lookup_join(
        df,
        parent_ids_df.selectExpr(f"id AS {foreign_key}", "true AS has_parent"),
        [foreign_key],
    )
    reason = (
        f"coalesce(error_reason, IF(has_parent, NULL, '{foreign_key}: no such parent'))"
    )
    return joined_df.withColumn("error_reason", expr(reason)).drop("has_parent")


def _reject_duplicates(df: DataFrame, stored_keys_df: DataFrame) -> DataFrame:
    """Add `outcome`, accepting a row only if it is the first occurrence of all its keys and none is already stored.

    Counting first occurrences per row avoids a join on the key, which may be heavily skewed.
    """
    staged_keys_df = df.filter("error_reason IS NULL").selectExpr(
        "stage_id", "inline(keys)"
    )
    first_occurrence_counts_df = (
        staged_keys_df.unionByName(stored_keys_df, allowMissingColumns=True)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min("stage_id").alias("winner"),
            expr("bool_or(stage_id IS NULL) AS is_taken"),
        )
        .filter("NOT is_taken")
        .groupBy(col("winner").alias("stage_id"))
        .agg(count("*").alias("keys_won"))
    )
    outcome = """CASE
        WHEN error_reason IS NOT NULL THEN 'orphan'
        WHEN coalesce(keys_won, 0) < size(keys) THEN 'duplicate'
        ELSE 'loaded' END"""
    return (
        df.join(first_occurrence_counts_df, "stage_id", "left")
        .withColumn("outcome", expr(outcome))
        .withColumn(
            "error_reason",
            expr("IF(outcome = 'duplicate', 'a unique key is taken', error_reason)"),
        )
        .drop("keys_won")
    )
