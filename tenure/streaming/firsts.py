"""Deduplicate a stream against an existing table, keeping the earliest row per key.

`dropDuplicates` would keep an arbitrary duplicate within a micro-batch, shuffle all rows for a key
to one task, and either hold unbounded state or drop rows that arrive behind the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, struct, when


def get_new_first_records(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's earliest batch row by `order_by`, if the key is new or the row precedes the stored one.

    An out-of-order row may be earlier than the `stored` row for its key. The column `displaced`
    holds the stored row it replaces, and is null for a new key.
    """
    row_struct = struct(*batch.columns)
    sort_key = struct(*order_by)
    combined = batch.withColumn("is_new", lit(True)).unionByName(
        stored.select(*batch.columns), allowMissingColumns=True
    )
    first_records = combined.groupBy(*keys).agg(
        min_by(row_struct, when(col("is_new"), sort_key)).alias("first"),
        min_by(row_struct, when(isnull("is_new"), sort_key)).alias("displaced"),
    )
    batch_sort_key, stored_sort_key = (
        struct(*(f"{side}.{name}" for name in order_by))
        for side in ("first", "displaced")
    )
    is_first = isnotnull("first") & (
        isnull("displaced") | (batch_sort_key < stored_sort_key)
    )
    return first_records.filter(is_first).select("first.*", "displaced")
