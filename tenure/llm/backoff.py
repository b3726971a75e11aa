"""Stupid Backoff language model scoring (Brants et al., 2007) from a table of n-gram counts.

The model is a table, hash-partitioned into buckets by n-gram, and is never collected on a single
node. Documents are exploded into n-grams, the n-grams are joined to the table bucket by bucket,
and the word scores are summed per document.

A corpus has several times more n-grams than words, so one row per n-gram would be far larger than
the text. Instead, n-grams are deduplicated within each block of documents and shuffled as one
packed row per bucket. This also limits skew: a bucket receives each n-gram at most once per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tenure.llm.frames import limit_arrow_batch_size, to_valid_utf8
from tenure.llm.ngram_blocks import (
    count_blocks,
    explode_block,
    join_bucket,
    score_block,
    sum_counts,
)
from tenure.operators.skew import lookup_join, repartition_for_cores
from tenure.sources.scratch import materialize, eager_shuffle_cleanup

BLOCK_BYTES = 8 * 2**20

_ID_BYTES = 8
_MAX_REPEATS = 2**20
_SCORES_SCHEMA = (
    "doc_id long, words long, backoffs long, log10_score double, repeats int"
)


@dataclass(frozen=True)
class NgramCounts:
    """An n-gram model. `table` has columns `bucket`, `gram` and `count` for n-grams of up to `order` words."""

    table: DataFrame
    order: int
    buckets: int


def count_ngrams(
    docs: DataFrame, order: int = 3, min_count: int = 1, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count the n-grams in the `text` column and keep those that occur at least `min_count` times.

    Text is split on whitespace and lowercased. N-grams never span documents. Null and empty texts
    are ignored, and duplicate rows are each counted. One bucket is used per `block_bytes` of text.
    """
    num_buckets = _block_count(docs, block_bytes)
    partial_counts = limit_arrow_batch_size(
        repartition_for_cores(docs.select(to_valid_utf8("text").alias("text")))
    ).mapInArrow(
        partial(count_blocks, order, num_buckets, block_bytes),
        "bucket long, grams binary, counts binary",
    )
    table = partial_counts.groupBy("bucket").applyInArrow(
        lambda rows: sum_counts(min_count, rows), "bucket long, gram long, count long"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        return NgramCounts(materialize(table), order, num_buckets)


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    backoff: float = 0.4,
    leave_one_out: bool = False,
    num_passes: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `words`, `backoffs`, `log10_score` and `perplexity` for each row (doc_id, text).

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's context and multiplied by `backoff` for each context word dropped. An
    out-of-vocabulary word gets a count of 1. `leave_one_out` is meant for the model's training
    documents: it excludes the occurrence being scored from each count.

    A null or empty text has no words, a score of 0 and a null perplexity. Duplicate rows and null
    ids are scored normally. Other columns are ignored, and empty input gives empty output. The join
    is split into `num_passes` passes, so only one pass's shuffle data is on disk at a time.
    """
    docs = _collapse_duplicates(docs.select(col("doc_id").cast("long"), "text"))
    num_blocks = _block_count(docs, block_bytes)
    block_id = pmod(xxhash64("doc_id", "text", "bundle"), lit(num_blocks))
    texts = limit_arrow_batch_size(
        docs.select(
            "doc_id",
            to_valid_utf8("text").alias("text"),
            "repeats",
            block_id.alias("block"),
        )
    )
    order, num_buckets = model.order, model.buckets
    score_fn = partial(score_block, order, backoff, int(leave_one_out))

    def score_pass(pass_index: int) -> DataFrame:
        blocks = texts.filter(col("block") % num_passes == pass_index).groupBy("block")
        exploded = blocks.applyInArrow(
            lambda rows: explode_block(order, num_buckets, rows),
            "block long, bucket long, grams binary",
        )
        by_bucket = exploded.groupBy("bucket").cogroup(model.table.groupBy("bucket"))
        joined = by_bucket.applyInArrow(
            join_bucket, "block long, bucket long, counts binary"
        )
        return materialize(
            blocks.cogroup(joined.groupBy("block")).applyInArrow(
                score_fn, _SCORES_SCHEMA
            )
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        scores = reduce(
            DataFrame.union, map(score_pass, range(min(num_passes, num_blocks)))
        )
    scores = scores.withColumn("repeats", explode(sequence(lit(1), "repeats"))).drop(
        "repeats"
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "words"))
    )


def score_against_corpus(
    docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute leave-one-out scores for `docs` with a model built from `docs`; see `score_documents`.

    N-grams that occur once have a leave-one-out count of zero, so they are pruned from the table.
    """
    model = count_ngrams(docs, order, min_count=2, block_bytes=block_bytes)
    return score_documents(docs, model, leave_one_out=True, block_bytes=block_bytes)


def _collapse_duplicates(docs: DataFrame) -> DataFrame:
    """Collapse duplicates into one row per `bundle` with a `repeats` count, to avoid skewing one block.

    Duplicates are detected by id first, so the text is not shuffled when all ids are unique.
    """
    default_cols = {"bundle": lit(0), "repeats": lit(1)}
    keyed = docs.withColumn("key", struct("doc_id"))
    duplicate_ids = materialize(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    if duplicate_ids.isEmpty():
        return docs.withColumns(default_cols)
    duplicate_counts = (
        lookup_join(keyed, duplicate_ids, ["key"], "inner")
        .groupBy("doc_id", "text")
        .count()
    )
    bundles = duplicate_counts.withColumn(
        "bundle", explode(sequence(lit(0), col("count") - 1, lit(_MAX_REPEATS)))
    )
    collapsed = bundles.withColumn(
        "repeats", least(col("count") - col("bundle"), lit(_MAX_REPEATS)).cast("int")
    )
    unique_docs = lookup_join(keyed, duplicate_ids, ["key"], "left_anti").withColumns(
        default_cols
    )
    return materialize(unique_docs.drop("key").unionByName(collapsed.drop("count")))


def _block_count(docs: DataFrame, block_bytes: int) -> int:
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + _ID_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)
