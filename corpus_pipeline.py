"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the document schema. See the operators in `tenure.llm` for how null, empty
and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tenure.llm import jobs, mixing, packing, secret_scan, simhash, toxicity
from tenure.llm.secret_examples import generate_synthetic_findings
from tenure.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`. Null texts are kept."""
    return toxicity.drop_toxic(docs, jobs.fit_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and update `n_chars` to match. No rows are dropped."""
    redacted = secret_scan.redact_secrets(
        docs, secret_scan.fit_secret_forest(generate_synthetic_findings(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted
    is_redacted = col("text").contains(secret_scan.REDACTION)
    return redacted.withColumn(
        "n_chars", when(is_redacted, length("text")).otherwise(col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the target source weights."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and return the packed sequences with their ids and pieces."""
    pieces = packing.tokenize_and_split(
        docs, jobs.default_tokenizer(), jobs.SEQUENCE_TOKENS
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, jobs.SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
