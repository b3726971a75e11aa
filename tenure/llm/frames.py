"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    forall,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tenure.operators.ordered import row_number, with_running
from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

TEXT_BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes, unless a limit is already configured.

    By default a text batch can reach 64 MB, and the JVM and the Python worker each hold several copies.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)
    return docs


def to_valid_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN component."""
    all_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < lit(float("inf"))
    )
    return coalesce(all_finite, lit(False))


def bounded_sample(
    df: DataFrame, id_col: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` of the `total_rows` rows in `df`."""
    sample_hash = xxhash64(id_col)
    return (
        df.filter(pmod(sample_hash, lit(max(total_rows, 1))) < 2 * max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def split_large_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, part_rows: int
) -> DataFrame:
    """Salt each group into `parts` of up to roughly `part_rows` rows, adding a zero-based `part` column."""
    num_parts = ceil(count("*") / part_rows).cast("int")
    large_groups = materialize(
        df.groupBy(*keys).agg(num_parts.alias("parts")).filter("parts > 1")
    )
    with_parts = lookup_join(df, large_groups, keys).fillna({"parts": 1})
    return with_parts.withColumn("part", pmod(F.hash(id_col), col("parts")))


def document_key(*columns: Column | str) -> Column:
    """Build a null-safe join key from `columns` and a hash of `text`."""
    return struct(*columns, xxhash64("text").alias("text_hash"))


def replicate_rows(docs: DataFrame, key: Column, quotas: DataFrame) -> DataFrame:
    """Replicate the rows of `docs` according to `quotas` (key, rows, copies), preserving all columns.

    A key's `copies` are distributed evenly across its `rows`. Rows without a quota are dropped.
    """
    quotas = materialize(quotas.filter("copies > 0"))
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    # Hint a shuffle join: quotas grow with the corpus, but compress so well that Spark would broadcast them.
    with_copies = lookup_join(
        keyed, quotas.filter("rows = 1").hint("shuffle_hash"), ["key"], "inner"
    ).select("row", "copies")
    if not (shared_quotas := quotas.filter("rows > 1")).isEmpty():
        with_copies = with_copies.union(
            _distribute_copies(
                lookup_join(keyed, materialize(shared_quotas), ["key"], "inner")
            )
        )
    return (
        with_copies.filter("copies > 0")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Assign each `row` its share of its key's `copies`. This is deterministic except among identical rows."""
    order_cols = {
        "row_hash": xxhash64(col("row").cast("string")),
        "arrival": monotonically_increasing_id(),
    }
    numbered = with_running(
        materialize(duplicates.withColumns(order_cols)),
        ["key"],
        list(order_cols),
        number=row_number(),
    )
    return numbered.selectExpr("row", "(copies + number - 1) div rows AS copies")
