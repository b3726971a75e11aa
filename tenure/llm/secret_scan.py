"""Detect and redact credentials in documents, using only built-in DataFrame functions.

A single broad regex extracts candidates: long tokens, assigned values and private-key blocks. Most
are hashes, identifiers, placeholders or just long words. A random forest trained on labelled
findings filters out those false positives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tenure.llm.forest import RandomForest, fit_forest
from tenure.llm.secret_features import extract_finding_features
from tenure.operators.skew import repartition_for_cores

THRESHOLD = 0.5
REDACTION = "<SECRET>"

_CONTEXT_CHARACTERS = 48
_CANDIDATE_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,24}PRIVATE KEY-----)?",
    r"""(?<=[=:] ?["']?)(?!//)[^\s"'`,;<>&=:]{8,}+={0,2}""",
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    r"[\w+/-]{16,}+={0,2}",
)
_CANDIDATE_REGEX = rf"(?<![A-Za-z0-9])(?=\S{{8}})(?:{'|'.join(_CANDIDATE_PATTERNS)})"


def fit_secret_forest(
    findings: DataFrame,
    num_trees: int = 24,
    max_depth: int = 10,
    sample_rows: int = 100_000,
) -> RandomForest:
    """Train on at most `sample_rows` labelled findings (candidate, before, after, path, is_secret).

    Reviewed `scan_secrets` output can be used as input. Rows with a null candidate or label are ignored.
    """
    training_data = findings.filter(isnotnull("candidate")).select(
        _build_feature_vector(
            struct("candidate", "before", "after"), col("path")
        ).alias("features"),
        col("is_secret").cast("boolean").alias("label"),
    )
    return fit_forest(training_data, num_trees, max_depth, sample_rows)


def scan_secrets(
    docs: DataFrame, forest: RandomForest, path_col: str = "source"
) -> DataFrame:
    """Scan the full text of `docs` (doc_id, text and `path_col`) and return one row per candidate.

    Returns `doc_id`, the zero-based character offsets `start` and `end`, the `candidate`, the
    context `before` and `after` it, its `path`, the predicted `probability`, and `is_secret`, which
    is true when the probability is at least 0.5.

    Null and empty texts have no candidates, and a null path is treated as empty. Duplicate rows are
    reported once, and null ids are handled like any other id. Other columns are ignored. Empty input
    returns an empty result.
    """
    texts = repartition_for_cores(
        docs.select("doc_id", "text", col(path_col).alias("path"))
    )
    exploded_findings = posexplode(
        _transform_candidates(col("text"), _build_findings)
    ).alias("number", "finding")
    findings = (
        texts.withColumn("text_hash", xxhash64("text"))
        .select("doc_id", "path", "text_hash", exploded_findings)
        .distinct()
    )
    length = F.length("finding.candidate")
    doc_window = Window.partitionBy("doc_id", "path", "text_hash").orderBy("number")
    scored = findings.withColumn(
        "end", F.sum(col("finding.skipped") + length).over(doc_window)
    ).select(
        "doc_id",
        (col("end") - length).alias("start"),
        "end",
        "finding.candidate",
        "finding.before",
        "finding.after",
        "path",
        forest.probability(_build_feature_vector(col("finding"), col("path"))).alias(
            "probability"
        ),
    )
    return scored.withColumn("is_secret", col("probability") >= THRESHOLD)


def redact_secrets(
    docs: DataFrame, forest: RandomForest, path_col: str = "source"
) -> DataFrame:
    """Replace each span that `scan_secrets` classifies as a secret with `<SECRET>`, without a shuffle.

    All rows and other columns are preserved, and null text stays null.
    """

    def redact_finding(finding: Column) -> Column:
        is_secret = (
            forest.probability(_build_feature_vector(finding, docs[path_col]))
            >= THRESHOLD
        )
        return when(is_secret, REDACTION).otherwise(finding.candidate)

    def build_redacted_text(candidates: Column, gaps: Column) -> Column:
        replacements = transform(_build_findings(candidates, gaps), redact_finding)
        return array_join(
            zip_with(gaps, replacements, lambda gap, value: concat_ws("", gap, value)),
            "",
        )

    return docs.withColumn(
        "text",
        coalesce(
            _transform_candidates(docs["text"], build_redacted_text), docs["text"]
        ),
    )


def _transform_candidates(
    text: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to a text's candidates and the gaps around them. Return null if there are no candidates.

    Each array is wrapped in a single-element `transform` so that it is evaluated only once.
    """

    def apply_if_nonempty(candidates: Column) -> Column:
        wrapped_gaps = array(split(text, _CANDIDATE_REGEX))
        return when(
            size(candidates) > 0,
            transform(wrapped_gaps, lambda gaps: func(candidates, gaps))[0],
        )

    return transform(
        array(regexp_extract_all(text, lit(_CANDIDATE_REGEX), 0)), apply_if_nonempty
    )[0]


def _build_findings(candidates: Column, gaps: Column) -> Column:
    """Build a struct per candidate with its context and the number of characters `skipped` since the previous one."""

    def build_finding(candidate: Column, index: Column) -> Column:
        # A long key name is itself a candidate, but must still appear in the context before its value.
        preceding = concat_ws("", get(candidates, index - 1), gaps[index])
        return struct(
            candidate.alias("candidate"),
            right(preceding, lit(_CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[index + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            F.length(gaps[index]).alias("skipped"),
        )

    return transform(candidates, build_finding)


def _build_feature_vector(finding: Column, path: Column) -> Column:
    features = extract_finding_features(
        finding.candidate, finding.before, finding.after, path
    )
    return array(*(feature.cast("double") for feature in features.values()))
