"""Test helpers for writing Parquet tables, reading them without Spark, and comparing results."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tenure.model.tables import FEEDS, WAREHOUSE_TABLES
from tenure.plans.catalog import expected_sql

ALL_TABLES = {table.name: table for table in (*WAREHOUSE_TABLES, *FEEDS)}

# Wildcard for expected rows. Matches any non-empty string, such as a generated id or a reason message.
ANY = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,2)": pa.decimal128(3, 2),
}


def at(moment: str) -> datetime:
    return datetime.fromisoformat(moment).replace(tzinfo=timezone.utc)


class Tables:
    """A folder of Parquet tables, with each table's distinct rows exposed as an attribute."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)
        for name in ALL_TABLES:
            rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            distinct_rows = {
                tuple(row.values()): SimpleNamespace(**row) for row in rows
            }
            setattr(self, name, list(distinct_rows.values()))

    def sql_result(self, job: str) -> list[tuple]:
        """Run a job's reference SQL against these tables in DuckDB and return the rows."""
        with duckdb.connect() as connection:
            for name in ALL_TABLES:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return connection.execute(expected_sql()[job]).fetchall()


def write_tables(folder: Path, **rows_by_table: list[dict]) -> Tables:
    """Write all twelve tables as Parquet. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in ALL_TABLES.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in table.types.items()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return Tables(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or selected columns, as tuples with timestamps as UTC datetimes."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that rows match in any order, allowing for floating-point tolerance and ANY wildcards."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    wildcard_indices = {
        index for row in expected for index, value in enumerate(row) if value is ANY
    }

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for index, value in enumerate(row)
            if index not in wildcard_indices
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_matches, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _matches(got: object, wanted: object) -> bool:
    if wanted is ANY:
        return isinstance(got, str) and got != ""
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
