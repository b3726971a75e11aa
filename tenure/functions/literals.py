"""Render domain model constants as Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_sql(value: object) -> str:
    """Render a string, number, boolean or None, or a sequence or mapping of them, as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, Mapping):
        return f"map({list_sql(item for entry in value.items() for item in entry)})"
    if isinstance(value, (list, tuple)):
        return f"array({list_sql(value)})"
    return str(value)


def list_sql(values: Iterable[object]) -> str:
    return ", ".join(literal_sql(value) for value in values)


def case_sql(expr: str, branches: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that selects a SQL expression from `branches` by the value of `expr`."""
    clauses = " ".join(
        f"WHEN {literal_sql(value)} THEN {result}" for value, result in branches.items()
    )
    return f"CASE {expr} {clauses} ELSE {default} END" if branches else default


def map_values_sql(
    expr: str, mapping: Mapping[str, object], default: object = None
) -> str:
    """Build a CASE expression that maps the value of `expr` to a literal."""
    branches = {key: literal_sql(value) for key, value in mapping.items()}
    return case_sql(expr, branches, literal_sql(default))


def map_values(
    column: str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Return `map_values_sql` as a Column, for small static lookups without a join."""
    return F.expr(map_values_sql(column, mapping, default))
