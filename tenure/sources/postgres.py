"""PostgreSQL connector for the warehouse tables. Requires the PostgreSQL JDBC driver on the cluster."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import UUID, uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tenure.model.tables import LEDGER, WarehouseTable
from tenure.sources.exports import conform_to_schema

_DATABASE_TABLE_NAMES = {LEDGER: "transactions"}


@dataclass(frozen=True)
class PostgresDatabase:
    """A database at a JDBC `url`. `properties` holds the user, password and other connection settings."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    respells_json = True

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read a table in parallel, partitioned by primary key range, and cast it to its declared schema."""
        table_name = _DATABASE_TABLE_NAMES.get(table, table.name)
        properties = dict(self.properties)
        if table.types["id"] == "string":
            boundaries = uuid_range_boundaries(self.connections)
        else:
            bounds_query = f"(SELECT coalesce(min(id), 0) AS low, coalesce(max(id), 0) AS high FROM {table_name}) AS extent"
            min_id, max_id = self.spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            boundaries = [
                str(min_id + (max_id - min_id) * i // self.connections)
                for i in range(1, self.connections)
            ]
        # Without a fetch size, the JDBC driver would load an entire partition into memory.
        properties = {"fetchsize": "10000", **properties}
        df = self.spark.read.jdbc(
            self.url,
            table_name,
            predicates=range_predicates(boundaries),
            properties=properties,
        )
        return conform_to_schema(df, table)

    def extract(self, table: WarehouseTable, *columns: Column) -> DataFrame:
        return self.read(table).select("id", *columns)

    def upsert(self, table: WarehouseTable, df: DataFrame) -> None:
        """Load `df` into a new staging table in parallel, then merge it into `table` in one transaction.

        Strings are sent untyped so that the server can cast them to uuid, enum or jsonb.
        """
        table_name = _DATABASE_TABLE_NAMES.get(table, table.name)
        staging_table = f"staging_{uuid4().hex}"
        options = {
            "stringtype": "unspecified",
            "reWriteBatchedInserts": "true",
            "numPartitions": str(self.connections),
        }
        self._execute(
            f"CREATE TABLE IF NOT EXISTS {staging_table} AS SELECT * FROM {table_name} LIMIT 0"
        )
        try:
            conform_to_schema(df, table).write.jdbc(
                self.url,
                staging_table,
                mode="append",
                properties={**options, **self.properties},
            )
            self._execute(build_merge_statement(table, staging_table))
        finally:
            self._execute(f"DROP TABLE IF EXISTS {staging_table}")

    def _execute(self, statement: str) -> None:
        """Execute SQL via a read's `sessionInitStatement`. Spark may run it twice, so it must be idempotent."""
        properties = {
            **self.properties,
            "sessionInitStatement": statement,
            "fetchsize": "0",
        }
        self.spark.read.jdbc(
            self.url, "(SELECT 1 AS done) AS statement", properties=properties
        ).collect()


def build_merge_statement(table: WarehouseTable, staging_table: str) -> str:
    """Build an upsert by primary key. It deduplicates staged rows, which a retried task may have written twice."""
    columns = ", ".join(table.columns)
    updates = ", ".join(
        f"{name} = excluded.{name}" for name in table.columns if name != "id"
    )
    return (
        f"INSERT INTO {_DATABASE_TABLE_NAMES.get(table, table.name)} ({columns}) SELECT DISTINCT ON (id) {columns} "
        f"FROM {staging_table} ON CONFLICT (id) DO UPDATE SET {updates}"
    )


def uuid_range_boundaries(num_ranges: int) -> list[str]:
    """Return SQL literals that split the UUID space into equal ranges."""
    return [f"'{UUID(int=2**128 * i // num_ranges)}'" for i in range(1, num_ranges)]


def range_predicates(boundaries: Sequence[str]) -> list[str]:
    """Build `id` range predicates from ascending `boundaries`. Every row matches exactly one predicate."""
    if not boundaries:
        return ["true"]
    inner_predicates = [
        f"id >= {low} AND id < {high}" for low, high in pairwise(boundaries)
    ]
    return [f"id < {boundaries[0]}", *inner_predicates, f"id >= {boundaries[-1]}"]
