"""Ready-to-run corpus jobs. Each applies one operator to a full table in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding, label), `pages` (page_id, url, html), `captures` (page_id, url, fetched_at) and
`url_list_changes` (entry, action, dated).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    isnotnull,
    length,
    lower,
    lpad,
    transform,
)

from tenure.llm import (
    backoff,
    embedding_dedup,
    mixing,
    packing,
    secret_scan,
    simhash,
    toxicity,
    url_lists,
    voronoi,
    warc,
)
from tenure.llm.frames import is_finite
from tenure.llm.secret_examples import generate_synthetic_findings
from tenure.sources.scratch import new_scratch_path, materialize, scratch_scope

SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of word_bpe_49k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_holdout() -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout())
    return toxicity.fit_on_documents(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, reviewed: str | None = None
) -> DataFrame:
    """List every candidate credential in the documents with its random forest prediction.

    The forest is trained on synthetic findings, plus the Parquet directory `reviewed` if given.
    """
    labelled = generate_synthetic_findings(spark)
    if reviewed:
        labelled = labelled.unionByName(
            spark.read.parquet(reviewed).select(*labelled.columns)
        )
    forest = secret_scan.fit_secret_forest(labelled)
    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), forest
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, min_cosine: float = 0.93
) -> DataFrame:
    """Group each label's near-duplicate embeddings by cosine similarity and mark one per group as kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def url_rulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each capture against the blocklist and allowlist as of its fetch time."""
    captures, changes = (
        read_corpus_table(spark, data_dir, name)
        for name in ("captures", "url_list_changes")
    )
    return url_lists.evaluate_captures(captures, changes)


def backoff_scores(spark: SparkSession, data_dir: str, *, order: int = 3) -> DataFrame:
    """Score each document with an n-gram model built from the whole corpus."""
    return backoff.score_against_corpus(
        read_corpus_table(spark, data_dir, "documents"), order
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        docs, tokenizer_file or default_tokenizer(), capacity
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack the documents into training sequences, and return each with its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        docs, tokenizer_file or default_tokenizer(), capacity
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each document's sampled word count in a data mix. Sources get `weights` cyclically in name order."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), weights, share, seed=seed
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """For each embedding whose id is a multiple of `query_every`, find the `k` highest inner products.

    Components are rounded down to multiples of 1/256 and scaled to integers, so scores are exact.
    """
    scaled = transform(
        "embedding", lambda component: floor(component.cast("double") * 256)
    )
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = embeddings.select("vec_id", scaled.alias("vector"))
    return voronoi.top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scores = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir),
    )
    return scores.select("doc_id", is_holdout().alias("held_out"), "score", "predicted")


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    captured_at: str = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """Write the pages to indexed WARC archives, read them back and return each page's record metadata.

    `archive_dir` defaults to a new directory under the cluster's shared scratch directory.
    """
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    with scratch_scope(spark):
        monolithic_dir = new_scratch_path(spark, "monolithic")
        warc.write_archives(
            read_corpus_table(spark, data_dir, "pages"), monolithic_dir, captured_at
        )
        if (
            corrupt_archive := warc.normalize_archives(
                spark, monolithic_dir, archive_dir
            )
            .filter(isnotnull("damage"))
            .first()
        ):
            raise OSError(f"{corrupt_archive.source}: {corrupt_archive.damage}")
    records = warc.read_records(warc.read_index(spark, archive_dir))
    metadata_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": warc.payload_digest("payload"),
    }
    record_metadata = materialize(
        records.withColumns(metadata_cols).drop("payload", "url")
    )
    return warc.resolve_revisits(record_metadata, *metadata_cols).select(
        "page_id", *metadata_cols, "record_type", "refers_to"
    )
