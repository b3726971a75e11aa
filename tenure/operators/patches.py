"""Apply change feeds of partial updates to customers and subscriptions.

Each edit is accepted or rejected as a whole. Accepted edits are applied in order of `changed_at`,
then `change_id`, and each sets `updated_at`, even if it changes nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tenure.functions import utc
from tenure.functions.json_values import (
    is_absent_sql,
    with_json_fields,
    with_json_object,
)
from tenure.functions.literals import literal_sql
from tenure.model.fields import Field
from tenure.model.tables import CUSTOMERS, ROW_CHANGES, SUBSCRIPTIONS, WarehouseTable
from tenure.operators.constraints import violations_text, with_violations
from tenure.operators.quarantine import quarantine
from tenure.operators.skew import lookup_join
from tenure.session import run_concurrently
from tenure.sources.scratch import materialize
from tenure.sources.store import Commit

EDITABLE_COLUMNS = {
    CUSTOMERS: ("email", "name", "country"),
    SUBSCRIPTIONS: (
        "plan",
        "status",
        "expires_at",
        "cancelled_at",
        "auto_renew",
        "amount_usd",
    ),
}


def apply_changes(
    commit: Commit, table: WarehouseTable, changes: DataFrame, now: utc.TimestampLike
) -> None:
    """Upsert a table's changes into it and quarantine the rejected ones.

    An unknown id is inserted if its changes supply every required column. This is possible for a
    customer, which requires only an email, but never for a subscription.
    """
    fields = [field for field in table.fields if field.name in EDITABLE_COLUMNS[table]]
    edits = materialize(_parse_edits(changes, table, fields))
    existing = commit.read(table)

    required_fields = [field for field in table.fields if field.required]
    can_insert = " AND ".join(
        f"new_{field.name} IS NOT NULL" if field in fields else "false"
        for field in required_fields
    )
    updates = _last_values(edits, fields).withColumn("can_insert", expr(can_insert))
    unmatched = updates.filter("NOT can_insert").join(existing, "id", "left_anti")

    def quarantine_rejected() -> None:
        joined = lookup_join(
            edits, unmatched.selectExpr("id", "'no such row' AS id_fault"), ["id"]
        )
        validated = joined.withColumn(
            "error_reason", coalesce("error_reason", "id_fault")
        )
        quarantine(commit, validated, ROW_CHANGES.name, "change_id", "patch_json")

    run_concurrently(
        commit.spark,
        lambda: commit.replace(table, _merge(existing, updates, fields, now)),
        quarantine_rejected,
    )


def _parse_edits(
    changes: DataFrame, table: WarehouseTable, fields: Sequence[Field]
) -> DataFrame:
    """Parse and validate edits. Each `new_<column>` is a struct of the new value, or null if the edit omits it."""
    parsed = with_json_object(
        changes.filter(col("target_table") == table.name), "patch_json"
    )
    validated = with_violations(parsed, {table.name: fields}, whole_rows=False)
    typed = with_json_fields(validated, {field.name: field.kind for field in fields})
    return typed.withColumn("error_reason", violations_text()).selectExpr(
        "row_id AS id",
        "change_id",
        "changed_at",
        "patch_json",
        "error_reason",
        *(
            f"IF({is_absent_sql(field.name)}, NULL, struct({field.name} AS value)) AS new_{field.name}"
            for field in fields
        ),
    )


def _last_values(edits: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Collapse valid edits to one row per id, keeping the latest value supplied for each column."""
    names = [f"new_{field.name}" for field in fields]
    latest_exprs = (
        f"max_by({name}, IF({name} IS NULL, NULL, struct(changed_at, change_id))) AS {name}"
        for name in names
    )
    return (
        edits.filter("error_reason IS NULL").groupBy("id").agg(*map(expr, latest_exprs))
    )


def _merge(
    existing: DataFrame,
    updates: DataFrame,
    fields: Sequence[Field],
    now: utc.TimestampLike,
) -> DataFrame:
    def merged_value_sql(field: Field) -> str:
        fallback = f"IF(is_stored, {field.name}, {literal_sql(field.default)})"
        return f"IF(new_{field.name} IS NULL, {fallback}, new_{field.name}.value)"

    return (
        existing.withColumn("is_stored", lit(True))
        .join(updates.withColumn("edited_at", utc.timestamp_literal(now)), "id", "full")
        .filter("is_stored OR can_insert")
        .withColumns(
            {
                **{field.name: expr(merged_value_sql(field)) for field in fields},
                "created_at": coalesce("created_at", "edited_at"),
                "updated_at": coalesce("edited_at", "updated_at"),
            }
        )
    )
