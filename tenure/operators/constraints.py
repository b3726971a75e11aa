"""Column constraints, unique keys and defaults for rows that arrive as JSON.

A database enforces these on every write. Parquet does not, so they are applied as explicit job steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit, when

from tenure.functions import utc
from tenure.functions.identifiers import deterministic_uuid
from tenure.functions.json_values import (
    ENTRIES_SQL,
    OBJECT_COLUMN,
    pushdown_barrier_sql,
    is_absent_sql,
    is_number_sql,
    cast_variant_sql,
    get_field_sql,
    with_json_fields,
    with_json_object,
)
from tenure.functions.literals import case_sql, list_sql, literal_sql, map_values_sql
from tenure.model.fields import DerivedDefault, Field, FieldKind
from tenure.model.tables import WAREHOUSE_TABLES, WarehouseTable
from tenure.operators.ordered import with_serial_ids
from tenure.operators.skew import repartition_for_cores
from tenure.sources.scratch import materialize
from tenure.sources.store import Snapshot

KEY_COLUMNS = ("table_name", "column_name", "key_value")

# Explicit ids at or above this limit do not advance the sequence, which could otherwise overflow.
_SERIAL_ID_LIMIT = 2**62


def with_violations(
    parsed_df: DataFrame,
    columns_by_table: Mapping[str, Sequence[Field]],
    whole_rows: bool = True,
) -> DataFrame:
    """Add `violations`: the column_name and first failed rule of each invalid column in `OBJECT_COLUMN`.

    The rules are unknown_column, not_null, type, enum, length and range. A row that has an unknown
    `target_table` or is not a JSON object gets a single violation for column `*`. If `whole_rows`
    is false, the objects are treated as partial updates and may omit any column.
    """
    rules = case_sql(
        "target_table",
        {name: _rules_sql(fields) for name, fields in columns_by_table.items()},
    )
    kinds = dict.fromkeys(
        field.kind for fields in columns_by_table.values() for field in fields
    )
    type_check = case_sql(
        "_cell.rule.kind", {kind.name: _type_check_sql(kind) for kind in kinds}
    )
    failed_rule = f"""CASE
        WHEN _cell.rule IS NULL THEN 'unknown_column'
        WHEN _cell.text IS NULL THEN IF(_cell.rule.nullable, NULL, 'not_null')
        WHEN NOT {type_check} THEN 'type'
        WHEN size(_cell.rule.choices) > 0 AND NOT array_contains(_cell.rule.choices, _cell.text) THEN 'enum'
        WHEN length(_cell.text) > _cell.rule.max_length THEN 'length'
        WHEN _cell.rule.kind = '{FieldKind.MONEY.name}' AND try_cast(_cell.text AS {FieldKind.MONEY.sql_type}) IS NULL
            THEN 'range'
        END"""
    cell = f"struct(_entry.key, _entry.value, string(_entry.value) AS text, ({rules})[_entry.key] AS rule)"
    present_column_violations = f"""filter(
        transform(
            transform(map_entries(_entries), _entry -> {cell}),
            _cell -> struct(_cell.key AS column_name, {failed_rule} AS rule)),
        _violation -> _violation.rule IS NOT NULL)"""

    required_columns = {
        name: [field.name for field in fields if field.required]
        for name, fields in columns_by_table.items()
    }
    missing_column_violations = f"""transform(
        array_except({map_values_sql("target_table", required_columns)}, map_keys(_entries)),
        _name -> struct(_name AS column_name, 'not_null' AS rule))"""
    violations = f"""CASE
        WHEN target_table NOT IN ({list_sql(columns_by_table)})
            THEN array(struct('*' AS column_name, 'unknown_table' AS rule))
        WHEN _entries IS NULL THEN array(struct('*' AS column_name, 'not_object' AS rule))
        ELSE {f"concat({present_column_violations}, {missing_column_violations})" if whole_rows else present_column_violations} END"""
    return parsed_df.selectExpr("*", f"{ENTRIES_SQL} AS _entries").selectExpr(
        "* EXCEPT (_entries)", f"{pushdown_barrier_sql(violations)} AS violations"
    )


def violations_text() -> Column:
    """Format `violations` as a single error message, or null if there are none."""
    message_sql = "concat_ws('; ', transform(violations, v -> concat(v.column_name, ': ', v.rule)))"
    return expr(f"IF(size(violations) > 0, {message_sql}, NULL)")


def check_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Parse staged rows into `OBJECT_COLUMN` and add `violations` of the target table's column constraints."""
    columns_by_table = {table.name: table.fields for table in WAREHOUSE_TABLES}
    return with_violations(_parse(staged_df), columns_by_table)


def column_violations(staged_df: DataFrame) -> DataFrame:
    return check_staged_rows(staged_df).selectExpr(
        "stage_id", "target_table", "inline(violations)"
    )


def staged_value_sql(field: Field) -> str:
    """Return SQL that casts a field of a parsed staged row to its declared type, then to a string."""
    value = get_field_sql(field.name)
    return f"string({cast_variant_sql(field.kind, value, f'string({value})')})"


def staged_keys() -> Column:
    """Return the non-null unique keys of a parsed staged row as an array of KEY_COLUMNS structs."""
    keys_by_table = {
        table.name: _keys_sql(
            table,
            {
                field.name: staged_value_sql(field)
                for field in table.fields
                if field.name in table.unique
            },
        )
        for table in WAREHOUSE_TABLES
    }
    return expr(
        f"filter({case_sql('target_table', keys_by_table)}, key -> key.key_value IS NOT NULL)"
    )


def stored_keys(tables: Mapping[WarehouseTable, DataFrame]) -> DataFrame:
    """Return one row of KEY_COLUMNS for each non-null unique key of each stored row."""
    key_dfs = (
        df.selectExpr(
            f"inline({_keys_sql(table, {name: f'string({name})' for name in table.unique})})"
        )
        for table, df in tables.items()
    )
    return reduce(DataFrame.unionByName, key_dfs).filter("key_value IS NOT NULL")


def key_collisions(
    staged_df: DataFrame, tables: Mapping[WarehouseTable, DataFrame]
) -> DataFrame:
    """Return the key values that would violate a unique constraint if all staged rows were loaded."""
    staged_keys_df = _parse(staged_df).select(
        inline(staged_keys()), lit(True).alias("is_staged")
    )
    return (
        staged_keys_df.unionByName(
            stored_keys(tables).withColumn("is_staged", lit(False))
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            expr("count_if(NOT is_staged) AS stored_count"),
            expr("count_if(is_staged) AS staged_count"),
        )
        .filter("stored_count + staged_count > 1")
    )


def apply_defaults(
    staged_df: DataFrame,
    table: WarehouseTable,
    now: utc.TimestampLike,
    warehouse: Snapshot,
) -> DataFrame:
    """Cast a table's staged objects to its schema and fill omitted columns with their defaults.

    Explicit nulls and unparseable values stay null. An omitted UUID is a hash of the staged
    row. Omitted serial ids continue after the highest id in the staged rows or the `warehouse`.
    """
    parsed_df = _parse(staged_df.filter(col("target_table") == table.name))
    typed_df = with_json_fields(
        parsed_df.select("stage_id", "row_json", OBJECT_COLUMN).filter(
            f"{OBJECT_COLUMN} IS NOT NULL"
        ),
        {field.name: field.kind for field in table.fields},
    )
    is_serial = table.types["id"] == FieldKind.BIGINT.sql_type
    derived_defaults = {
        DerivedDefault.NOW: utc.timestamp_literal(now),
        DerivedDefault.FRESH_ID: (
            lit(None)
            if is_serial
            else deterministic_uuid(table.name, "stage_id", "row_json")
        ),
    }
    defaults = {
        field.name: when(
            expr(is_absent_sql(field.name)),
            derived_defaults.get(field.default, field.default),
        )
        for field in table.fields
        if field.default is not None
    }
    filled_df = typed_df.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
    if not is_serial:
        return filled_df.selectExpr("stage_id", *table.columns)

    flagged_df = materialize(
        filled_df.selectExpr(
            "stage_id", *table.columns, f"{is_absent_sql('id')} AS needs_id"
        )
    )
    used_ids_df = flagged_df.select("id").union(warehouse.read(table).select("id"))
    missing_id_df = flagged_df.filter("needs_id")
    numbered_df = with_serial_ids(
        missing_id_df, ["stage_id"], _id_before_gap(used_ids_df, missing_id_df)
    )
    return flagged_df.filter("NOT needs_id").unionByName(numbered_df).drop("needs_id")


def _id_before_gap(used_ids_df: DataFrame, missing_id_df: DataFrame) -> int | None:
    """Return the highest used id below `_SERIAL_ID_LIMIT`, or a higher one if the new ids would otherwise collide."""
    is_high = col("id") >= _SERIAL_ID_LIMIT
    last_id, min_high_id = used_ids_df.agg(
        F.max(when(~is_high, col("id"))), F.min(when(is_high, col("id")))
    ).first()
    ids_needed = 0 if min_high_id is None else missing_id_df.count()
    while ids_needed:
        max_id_in_range = (
            used_ids_df.filter(col("id") <= (last_id or 0) + ids_needed)
            .agg(F.max("id"))
            .first()[0]
        )
        if max_id_in_range == last_id:
            break
        last_id = max_id_in_range
    return last_id


def _parse(staged_df: DataFrame) -> DataFrame:
    return with_json_object(repartition_for_cores(staged_df), "row_json")


def _rules_sql(fields: Iterable[Field]) -> str:
    """Return SQL for a map from column name to its validation rules."""
    entries = (
        f"'{field.name}', struct('{field.kind.name}' AS kind, {field.nullable} AS nullable, "
        f"CAST({literal_sql(field.choices)} AS array<string>) AS choices, "
        f"int({literal_sql(field.max_length)}) AS max_length)"
        for field in fields
    )
    return f"map({', '.join(entries)})"


def _type_check_sql(kind: FieldKind) -> str:
    """Return the SQL type check for `kind`. Money that overflows passes it and fails the range rule instead."""
    if kind is FieldKind.JSON:
        return "true"
    if kind is FieldKind.MONEY:
        return is_number_sql("_cell.value", "_cell.text")
    return f"({cast_variant_sql(kind, '_cell.value', '_cell.text')}) IS NOT NULL"


def _keys_sql(table: WarehouseTable, values: Mapping[str, str]) -> str:
    keys = (
        f"struct('{table.name}' AS table_name, '{name}' AS column_name, {value} AS key_value)"
        for name, value in values.items()
    )
    return f"array({', '.join(keys)})"
