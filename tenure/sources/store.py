"""A Parquet table store with atomic multi-table commits.

A job writes each table's new rows to a new folder, then commits by adding a versioned manifest
that lists the active folders of all tables. Readers use the latest manifest, so they see all of
a job's writes or none, and a failed job leaves no visible changes. Files are never overwritten
or deleted, and only one writer at a time is supported.

    <root>/_manifests/0000000002.json
    <root>/txn_ledger/write=v0000000002-<random>/part-....parquet
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, max_by, struct

from tenure.model.tables import Table, WarehouseTable
from tenure.sources.exports import conform_to_schema, empty_table, read_table
from tenure.sources.files import Folder, input_bytes
from tenure.sources.scratch import new_scratch_path, scratch_scope

# A stream writes one folder per table per micro-batch. Small folders are compacted once this many accumulate.
MERGE_FAN_IN = 16
SMALL_FOLDER_BYTES = 128 * 2**20

# A table is rewritten only once its pending upserts reach this fraction of its size.
COMPACTION_RATIO = 0.25

DEFAULT_WRITER = "other"


class StoreConflictError(RuntimeError):
    """Raised when a job would overwrite another job's changes to the same store."""


@dataclass
class Manifest:
    """The active folders of each table, relative to the root, and the progress of each stream.

    A table consists of its export in `seed_dir` (unless it was `replaced`) plus its `folders`, with
    its `upserts` merged in by key. `small_folders` is the subset of `folders` awaiting compaction.
    `authors` lists the jobs that have written to each table, and `highest` holds the high-water
    mark of a serial column along with the version at which it was computed.
    """

    version: int = 0
    seed_dir: str | None = None
    replaced: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    small_folders: dict[str, list[str]] = field(default_factory=dict)
    upserts: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    authors: dict[str, list[str]] = field(default_factory=dict)
    highest: dict[str, tuple[int | None, int]] = field(default_factory=dict)


class Snapshot:
    """A view of all tables in a store at one manifest version."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def read(
        self, table: Table, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read a table's current rows, applying the optional `key_filter` before merging upserts.

        Filtered reads use a sort-merge join, as a broadcast would collect keys on the driver in every micro-batch.
        """
        apply_filter = key_filter or (lambda df: df)
        df = apply_filter(self._without_upserts(table))
        if upserts := self.manifest.upserts.get(table.name):
            latest_df = _get_latest_rows(
                table, apply_filter(self._scan(table, upserts))
            )
            df = latest_df.unionByName(
                df.join(
                    latest_df.hint("merge") if key_filter else latest_df,
                    list(table.key),
                    "left_anti",
                )
            )
        return df

    def extract(self, table: Table, *columns: Column) -> DataFrame:
        """Select the key and `columns` from the current rows. Only these are shuffled when merging upserts."""
        df = self._without_upserts(table).select(*table.key, *columns)
        if upserts := self.manifest.upserts.get(table.name):
            latest_df = _get_latest_rows(
                table,
                self._scan(table, upserts).select(*table.key, *columns, "write"),
                df.columns,
            )
            df = latest_df.unionByName(
                df.join(latest_df.hint("merge"), list(table.key), "left_anti")
            )
        return df

    def written(self, table: Table) -> DataFrame:
        """Return the rows written by jobs, excluding seed data and pending upserts."""
        folders = self.manifest.folders.get(table.name)
        if not folders:
            return empty_table(self.spark, table)
        return self._scan(table, folders).selectExpr(*table.columns)

    def locations(self, table: Table) -> list[str]:
        """Return the paths that `written` reads, for use by external readers."""
        return [
            f"{self.root}/{folder}"
            for folder in self.manifest.folders.get(table.name, [])
        ]

    def progress(self, reader: str) -> int:
        """Return the last committed position of a stream or relay, in its own numbering, or -1 if none."""
        return self.manifest.progress.get(reader, -1)

    def _without_upserts(self, table: Table) -> DataFrame:
        seed_dir = self.manifest.seed_dir
        if (
            seed_dir
            and isinstance(table, WarehouseTable)
            and table.name not in self.manifest.replaced
        ):
            return read_table(self.spark, seed_dir, table).unionByName(
                self.written(table)
            )
        return self.written(table)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", f"{self.root}/{table.name}"
        )
        df = reader.parquet(*(f"{self.root}/{folder}" for folder in folders))
        # Partition paths do not distinguish empty strings from nulls, and `split_by` columns are never null.
        return df.fillna("", [table.split_by]) if table.split_by else df


class Commit(Snapshot):
    """A transaction holding one job's writes. Reads see the tables as they were before those writes.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest, author: str):
        super().__init__(spark, root, manifest)
        self.author = author
        self.next = deepcopy(manifest)
        self.next.version += 1

    def require_sole_author(self, tables: Iterable[Table]) -> None:
        """Raise `StoreConflictError` if another job has written to any of the tables."""
        if conflicts := [
            table.name
            for table in tables
            if set(self.manifest.authors.get(table.name, [])) - {self.author}
        ]:
            raise StoreConflictError(
                f"Other jobs have changed {', '.join(conflicts)} in {self.root}; run this one on a new store"
            )

    def start_over(self, tables: Iterable[Table]) -> None:
        """Reset tables to their seed data, for both reads and writes in this commit."""
        table_names = {table.name for table in tables}
        for manifest in (self.manifest, self.next):
            manifest.replaced = [
                name for name in manifest.replaced if name not in table_names
            ]
            for entries_by_table in (
                manifest.folders,
                manifest.small_folders,
                manifest.upserts,
                manifest.highest,
            ):
                for name in table_names:
                    entries_by_table.pop(name, None)

    def highest(self, table: Table, serial_column: str = "id") -> int | None:
        """Return the maximum of a table's only serial column, or None. Scans only data added since the last call."""
        cached_max, version = self.manifest.highest.get(table.name, (None, None))
        if version is None:
            unscanned_df = self._without_upserts(table).select(serial_column)
            folders = self.manifest.upserts.get(table.name, [])
        else:
            unscanned_df = empty_table(self.spark, table).select(serial_column)
            folders = [
                *self.manifest.folders.get(table.name, []),
                *self.manifest.upserts.get(table.name, []),
            ]
            folders = [folder for folder in folders if _parse_version(folder) > version]
        if folders:
            unscanned_df = unscanned_df.union(
                self._scan(table, folders).select(serial_column)
            )
        candidates = [
            value
            for (value,) in unscanned_df.dropna().orderBy(desc(serial_column)).take(1)
        ]
        max_value = max(
            candidates if cached_max is None else [cached_max, *candidates],
            default=None,
        )
        self.next.highest[table.name] = (max_value, self.manifest.version)
        return max_value

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, first compacting small folders if enough have accumulated."""
        folders = self.next.folders.get(table.name, [])
        small_folders = self.next.small_folders.setdefault(table.name, [])
        new_folders = []
        if len(small_folders) >= MERGE_FAN_IN:
            new_folders.append(self._write(table, self._scan(table, small_folders)))
            folders = [folder for folder in folders if folder not in small_folders]
            small_folders.clear()
        new_folders.append(self._write(table, df))
        self.next.folders[table.name] = folders + new_folders
        small_folders += [
            folder for folder in new_folders if self._size(folder) < SMALL_FOLDER_BYTES
        ]

    def appended(self, table: Table) -> DataFrame:
        """Read back the rows from this commit's last `append` to a table."""
        return self._scan(table, self.next.folders[table.name][-1:]).selectExpr(
            *table.columns
        )

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append only rows whose key was not written by an earlier job, making reruns idempotent."""
        self.append(table, df.join(self.written(table), list(table.key), "left_anti"))

    def replace(self, table: Table, df: DataFrame) -> None:
        self.next.folders[table.name] = [self._write(table, df)]
        self.next.upserts.pop(table.name, None)
        self.next.small_folders.pop(table.name, None)
        if table.name not in self.next.replaced:
            self.next.replaced.append(table.name)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key. Call at most once per table per commit.

        Uses merge-on-read, so only `df` is written. When many folders are pending, the latest small
        ones are compacted, or the table is rewritten if the upserts reach `COMPACTION_RATIO` of its size.
        """
        pending = self.next.upserts.setdefault(table.name, [])
        pending.append(self._write(table, df))
        if len(pending) <= MERGE_FAN_IN:
            return
        next_snapshot = Snapshot(self.spark, self.root, self.next)
        sizes = list(map(self._size, pending))
        compact_from = max(
            (i + 1 for i, size in enumerate(sizes) if size >= SMALL_FOLDER_BYTES),
            default=0,
        )
        if sum(sizes) >= COMPACTION_RATIO * input_bytes(
            next_snapshot._without_upserts(table)
        ):
            self.replace(table, next_snapshot.read(table))
        elif len(pending) - compact_from > MERGE_FAN_IN:
            pending[compact_from:] = [
                self._write(
                    table,
                    _get_latest_rows(table, self._scan(table, pending[compact_from:])),
                )
            ]

    def replace_splits(
        self, table: Table, df: DataFrame, should_replace: Callable[[str], bool]
    ) -> None:
        """Write `df`, replacing the `split_by` partitions whose string value satisfies `should_replace`."""
        output_folder = self._write(table, df)
        names = Folder(self.spark, f"{self.root}/{output_folder}").names()
        retained_folders = [
            folder
            for folder in self.next.folders.get(table.name, [])
            if not should_replace(parse_partition_value(folder))
        ]
        new_folders = [
            f"{output_folder}/{name}"
            for name in names
            if name.startswith(f"{table.split_by}=")
        ]
        self.next.folders[table.name] = retained_folders + new_folders

    def note_progress(self, reader: str, position: int) -> None:
        self.next.progress[reader] = position

    def _size(self, folder: str) -> int:
        return Folder(self.spark, f"{self.root}/{folder}").size()

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"{table.name}/write=v{self.next.version:010d}-{uuid4().hex[:12]}"
        conform_to_schema(df, table).write.parquet(
            f"{self.root}/{folder}", partitionBy=table.split_by
        )
        self.next.authors[table.name] = sorted(
            {*self.next.authors.get(table.name, []), self.author}
        )
        return folder


class Store:
    """A table store at `root`, which defaults to a new path in the cluster's shared folder.

    If `seed_dir` is given, a new store is seeded with the five warehouse tables exported there.
    They are read in place and never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, seed_dir: str | None = None
    ):
        self.spark = spark
        self.root = Folder(
            spark, str(root or new_scratch_path(spark, "store"))
        ).qualified()
        self._seed_dir = Folder(spark, str(seed_dir)).qualified() if seed_dir else None
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._known_version = 0

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at `version` (the latest by default), isolated from later commits."""
        return Snapshot(self.spark, self.root, self._manifest(version))

    @contextmanager
    def commit(self, author: str = DEFAULT_WRITER) -> Iterator[Commit]:
        """Commit the block's writes if it exits without an error. The block runs in a `scratch_scope`."""
        commit = Commit(self.spark, self.root, self._manifest(None), author)
        with scratch_scope(self.spark):
            yield commit
        self._manifests.create_text(
            _manifest_file_name(commit.next.version), json.dumps(asdict(commit.next))
        )

    def _manifest(self, version: int | None) -> Manifest:
        version = self._newest_version() if version is None else version
        if version == 0:
            return Manifest(seed_dir=self._seed_dir)
        return Manifest(
            **json.loads(self._manifests.read_text(_manifest_file_name(version)))
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; streams create too many manifests to list each time."""
        step = 1
        while step:
            if self._manifests.has(_manifest_file_name(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version


def parse_partition_value(folder: str) -> str:
    """Extract the value from a `<column>=<value>` partition path."""
    return folder.rpartition("=")[2]


def _get_latest_rows(
    table: Table, upserts_df: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    columns = columns or table.columns
    value_columns = [name for name in columns if name not in table.key]
    latest_df = upserts_df.groupBy(*table.key).agg(
        max_by(struct(*value_columns), "write").alias("row")
    )
    return latest_df.select(
        *(f"row.{name}" if name in value_columns else name for name in columns)
    )


def _parse_version(folder: str) -> int:
    return int(re.search(r"write=v(\d+)", folder)[1])


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
