"""Mix sources to target weights with systematic sampling, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tenure.llm.frames import document_key, replicate_rows
from tenure.operators.ordered import (
    running_sum,
    with_row_numbers,
    with_running_in_slices,
)
from tenure.operators.skew import lookup_join, repartition_for_cores
from tenure.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are exact, so results do not depend on how a source is partitioned.
_COPIES_TYPE = "decimal(14,9)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (doc_id, text, source) to include in the mix.

    Returns one row per input row with `doc_id`, `source`, `size` (word count), the source's
    `source_size` and `target`, `copies`, `taken` (words across all copies), and the join `key` used
    by `apply_mix`. The word budget, `fraction` of the total word count, is allocated to sources by
    `weights`: either a mapping by name (unlisted sources get 0) or a sequence cycled over the sorted
    source names, nulls last. Each target is capped at `max_repeats` times the source size, and the
    excess is redistributed to the other sources by weight.

    A document's expected copy count is its source's target divided by the source size. These counts
    form a running sum per source, starting at a random offset, and a document gets one copy for each
    integer its interval of the sum crosses. Because documents are sorted by size, each source deviates
    from its target by less than its largest document. Ties are broken by a hash of the id and `seed`.

    Null text has size 0, and sources with no words are not sampled. Null is treated as a regular
    source. Each row is a separate document, including duplicate rows and rows with null or duplicate
    ids. Other columns are ignored. Empty input returns an empty result.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    # `arrival` is a tiebreaker for duplicate rows, so even a large group of them can be spread across tasks.
    derived_cols = {
        "size": word_count,
        "key": _row_key(),
        "arrival": monotonically_increasing_id(),
    }
    doc_sizes = materialize(
        repartition_for_cores(docs.select("doc_id", "source", "text"))
        .withColumns(derived_cols)
        .drop("doc_id", "text")
    )
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    null_safe_source = struct("source").alias("source_key")
    targets = sources.select(
        null_safe_source,
        "source_size",
        _target_size(sources, fraction, max_repeats).alias("target"),
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0))
    docs_with_targets = lookup_join(
        doc_sizes.select("*", null_safe_source), targets, ["source_key"], "inner"
    ).withColumns(
        {
            "expected": expected_copies.cast(_COPIES_TYPE),
            "draw": xxhash64(lit(seed), "key.doc_id"),
        }
    )
    sort_cols = ["size", "draw", "key", "arrival"]
    running_totals = with_running_in_slices(
        docs_with_targets.drop("source_key"),
        ["source"],
        sort_cols,
        total=running_sum("expected"),
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    copies = (
        floor(offset + col("total")) - floor(offset + col("total") - col("expected"))
    ).cast("int")
    plan = running_totals.withColumns({"copies": copies, "taken": copies * col("size")})
    return plan.select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "taken",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, preserving all columns."""
    quotas = plan.groupBy("key").agg(
        count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return replicate_rows(docs, _row_key(), quotas)


def _row_key() -> Column:
    return document_key("doc_id", "source")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return materialize(
            sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
        )
    indexed_sources = with_row_numbers(
        sources.withColumn("is_null", isnull("source")),
        ["is_null", "source"],
        "place",
        first=0,
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return indexed_sources.withColumn(
        "weight", weight_array[col("place") % len(weights)]
    )


def _target_size(sources: DataFrame, fraction: float, max_repeats: int) -> Column:
    """Compute target sizes by increasing the words per unit weight until uncapped sources absorb the excess."""
    max_size = (col("source_size") * max_repeats).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_size
        remaining_budget = fraction * F.sum("source_size") - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return least(col("weight") * words_per_weight, max_size)
        words_per_weight = next_words_per_weight
