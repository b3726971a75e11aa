"""Hot key detection and skew-aware joins that avoid sending all rows of a key to one task.

A reseller's pooled subscription, a busy agent or a message resent in a loop can account for a
large share of a table. Aggregations tolerate this thanks to partial aggregation before the shuffle.
Joins and order-dependent operations do not, so they handle hot keys separately. Which keys are
classified as hot affects only how work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    spark_partition_id,
    xxhash64,
)

from tenure.sources.files import input_bytes
from tenure.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.tenure.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Any key outside the top MAX_HOT_KEYS has less than 1/MAX_HOT_KEYS of the rows, so it needs no
# skew handling.
MAX_HOT_KEYS = 10_000

# Row limit for broadcasting a batch's key hashes or Kafka positions. Streaming micro-batches are smaller.
MAX_BATCH_ROWS = 2_000_000

SLICE = "_slice"
KEY_HASH = "_key_hash"

_SAMPLES_PER_HOT_KEY = 200
_BYTES_PER_ROW = 40
_PLAINLY_SMALL_BYTES = 10 * 2**20
_LARGE_INPUT_BYTES = 8 * 2**30
_MIN_REPARTITION_BYTES = 256 * 2**10
_MAX_REPARTITION_BYTES_PER_CORE = 64 * 2**20


def hot_key_predicate(
    df: DataFrame, keys: Sequence[str], threshold_multiplier: int = 1
) -> Column | None:
    """Return a predicate on `keys` that matches hot keys, or None if there are none.

    A key is hot when its row count exceeds roughly `spark.tenure.hotKeyRows` times `threshold_multiplier`.
    Counts are estimated in one job that reads only the key columns and shuffles a small sample.
    For inputs of a few megabytes, such as most micro-batches, that job is not worth running.
    """
    threshold = threshold_multiplier * int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if input_bytes(df) < threshold * _BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        df.selectExpr(f"{key_hash} AS key_hash")
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(f"count > {threshold * fraction}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return expr(f"{key_hash} IN ({', '.join(f'{row.key_hash}L' for row in hot_keys)})")


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup `table` that has at most one row per key.

    Rows with hot keys are not shuffled. Their matching lookup rows, at most MAX_HOT_KEYS, are broadcast.
    `how` must be left, inner or left_anti.
    """
    keys = list(keys)
    is_hot = hot_key_predicate(df, keys)
    if is_hot is None:
        return df.join(table, keys, how)
    table = table.withColumns(
        {key: col(key).cast(df.schema.toNullable()[key].dataType) for key in keys}
    )
    hot_joined = df.filter(is_hot).join(broadcast(table.filter(is_hot)), keys, how)
    return df.filter(~is_hot).join(table, keys, how).unionByName(hot_joined)


def is_small(df: DataFrame) -> bool:
    """Return whether the input of `df` is small enough that shuffling it is cheaper than an extra job."""
    return input_bytes(df) <= _PLAINLY_SMALL_BYTES


def is_batch_sized(df: DataFrame) -> bool:
    """Return whether a narrow projection of a stored or cached `df` is small enough to broadcast."""
    size_bytes = input_bytes(df)
    return size_bytes <= _PLAINLY_SMALL_BYTES or (
        size_bytes < _LARGE_INPUT_BYTES and df.count() <= MAX_BATCH_ROWS
    )


def only_keys_of(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter a large table to the keys in a batch, before an exact join or aggregation.

    The batch's key hashes are broadcast to avoid shuffling the table, so a rare hash collision can
    produce a false positive. Only a batch of over MAX_BATCH_ROWS falls back to a regular semi join.
    """
    if not is_batch_sized(batch):
        return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")
    cast_keys = (col(key).cast(table.schema[key].dataType) for key in keys)
    hashes = batch.select(xxhash64(*cast_keys).alias(KEY_HASH))
    hashes = hashes if is_small(batch) else hashes.distinct()
    return table.join(broadcast(hashes), xxhash64(*keys) == col(KEY_HASH), "left_semi")


def hash_of(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias(KEY_HASH)


@dataclass(frozen=True)
class KeySplit:
    """Splits rows by a small set of keys without a shuffle. A rare hash collision can select an extra key."""

    keys: Sequence[str]
    hashes: DataFrame

    def picked(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.hashes), xxhash64(*self.keys) == col(KEY_HASH), how
        )


def split_keys(hashes: DataFrame, keys: Sequence[str]) -> KeySplit | None:
    """Build a `KeySplit` for the keys that need an exact join or aggregation, from their `hash_of` values.

    Return None if all rows should take that step: the input is small or the keys are too many to broadcast.
    """
    if is_small(hashes):
        return None
    hashes = materialize(hashes)
    return KeySplit(keys, hashes) if is_batch_sized(hashes) else None


def repeated_hashes(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy(KEY_HASH).count().filter("count > 1").select(KEY_HASH)


def repartition_for_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work.

    A scan has at most one task per Parquet row group, and one row group may hold a million rows.
    Only medium inputs are shuffled: larger ones are already split, and smaller ones are not worth it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _MIN_REPARTITION_BYTES
        < input_bytes(df)
        < cores * _MAX_REPARTITION_BYTES_PER_CORE
    ):
        return df
    return df.repartition(cores) if len(df.inputFiles()) < cores else df


def with_range_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition by `columns` into evenly sized slices and add the partition id as SLICE.

    There are at most as many slices as shuffle partitions. Spark samples new bounds each time it
    runs a range shuffle, so the result is materialised to give all readers the same slices.
    """
    return materialize(
        df.repartitionByRange(*columns).withColumn(SLICE, spark_partition_id())
    )
