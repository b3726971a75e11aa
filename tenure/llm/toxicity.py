"""Score texts for toxicity, including insults that are misspelled, split up or spelled letter by letter.

A sentence is toxic if any of its words is, so the string-kernel SVM is trained on labeled sentences
with multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): every word of a clean
sentence must fall below the margin, and the top-scoring word of a toxic sentence above it. A text's
score is based on the sum of its positive word margins, so surrounding clean text does not dilute an insult.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    octet_length,
    xxhash64,
)

from tenure.llm.arrays import (
    chunk_by_size,
    expand_ranges,
    run_starts,
    iter_run_bounds,
    split_words,
)
from tenure.llm.frames import TEXT_BATCH_BYTES, limit_arrow_batch_size, to_valid_utf8
from tenure.llm.string_kernel import (
    MIN_MARGIN,
    MAX_LETTERS,
    WORD_TYPE,
    KernelSvm,
    SubsequenceKernel,
    fit_svm,
)
from tenure.operators.skew import repartition_for_cores

THRESHOLD = 0.5

# A margin change of 0.25 changes a text's odds by a factor of e.
_SIGMOID_SLOPE = 4.0

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_SENTENCE_END_PATTERN = r"[.!?]+\s+|\n"
_MIN_SPELLED_LETTERS = 4
_STEM_LETTERS = range(4, 8)
_REFITS = 4
_MODEL_SCHEMA = (
    "slots array<long>, weights array<double>, bias double, even_odds_margin double"
)


@dataclass(frozen=True)
class ToxicityModel:
    svm: KernelSvm
    even_odds_margin: float = 0.3
    """The total margin at which a text scores 0.5. A single obfuscated insult is enough to reach the default."""


@dataclass(frozen=True)
class _WordCandidates:
    """Candidate words in a batch of texts. Occurrence i is `forms[ids[i]]` and belongs to text `owners[i]`."""

    forms: np.ndarray
    ids: np.ndarray
    owners: np.ndarray


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return a text's toxicity score, from 0 to 1. Null texts and texts without letters get the minimum score."""

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            1
            / (
                1
                + np.exp(
                    _SIGMOID_SLOPE
                    * (model.even_odds_margin - _text_margins(texts, model.svm))
                )
            )
        )

    return score_batch(to_valid_utf8(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5) for each (doc_id, text) row.

    Duplicate rows and null ids are scored normally. Extra columns are ignored, and empty input returns no rows.
    """
    texts = limit_arrow_batch_size(repartition_for_cores(docs.select("doc_id", "text")))
    scored = texts.select("doc_id", toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that `score_toxicity` predicts to be clean, preserving all columns. Does not shuffle."""
    return limit_arrow_batch_size(docs).filter(
        toxicity_score("text", model) < THRESHOLD
    )


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 2500,
    sample_bytes: int = 8 * 2**20,
) -> ToxicityModel:
    """Train a model on documents (doc_id, text) and labels (doc_id, toxic) by deriving sentence labels.

    Each class is sampled by hash, up to `sample_documents` whole texts and `sample_bytes` in total.
    Texts larger than an eighth of `sample_bytes` are skipped. Null labels and ids are ignored, and a
    document with multiple labels is toxic if any of them is. If either class is missing, the model
    predicts every text to be clean.
    """
    id_hash = xxhash64("doc_id")
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )
    by_class = (doc_labels.filter(col("toxic") == label) for label in (False, True))
    clean, toxic = (
        class_df.orderBy(id_hash).limit(sample_documents) for class_df in by_class
    )
    texts = docs.select("doc_id", to_valid_utf8("text").alias("text")).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    texts = texts.filter(octet_length("text") <= sample_bytes // 8).distinct()
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(id_hash)
    )
    sample = texts.withColumn("bytes", cumulative_bytes).filter(
        col("bytes") <= sample_bytes
    )
    model_rows = sample.groupBy().applyInArrow(_fit_sample, _MODEL_SCHEMA).collect()
    if not model_rows:
        return ToxicityModel(_empty_svm())
    ((slots, weights, bias, margin),) = model_rows
    return ToxicityModel(
        KernelSvm(
            SubsequenceKernel(), np.array(slots, np.int64), np.array(weights), bias
        ),
        margin,
    )


def calibrate(svm: KernelSvm, texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Raise the margin threshold as needed to maximize accuracy. Helps when some insults are also ordinary words."""
    margins = _text_margins(texts, svm)
    min_cutoff = ToxicityModel.even_odds_margin
    cutoffs = np.append(
        min_cutoff, np.unique(margins[~toxic & (margins >= min_cutoff)]) + 0.01
    )
    errors = np.searchsorted(np.sort(margins[toxic]), cutoffs) - np.searchsorted(
        np.sort(margins[~toxic]), cutoffs
    )
    return ToxicityModel(svm, float(cutoffs[errors.argmin()]))


def label_sentences(texts: pa.Array, toxic: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Propagate document labels to sentences.

    All sentences of a clean document are labeled clean. In a toxic document, sentences containing a
    word significantly associated with toxic documents are labeled toxic, and the rest are dropped.
    """
    sentence_lists = pc.split_pattern_regex(texts, _SENTENCE_END_PATTERN)
    sentences = pc.list_flatten(sentence_lists)
    doc_indices = pc.list_parent_indices(sentence_lists).to_numpy()
    # Near-duplicates share most of their sentences. Downweight them so that together they count as one document.
    sentence_ids = sentences.dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(sentence_ids)[sentence_ids]
    weights = np.array(
        [
            1 / np.median(frequencies[start:stop])
            for start, stop in iter_run_bounds(doc_indices)
        ]
    )

    words = _extract_distinct_candidates(sentences)
    doc_words = _WordCandidates(words.forms, words.ids, doc_indices[words.owners])
    scores = _score_toxic_association(doc_words, toxic, weights)
    significance_cutoff = np.log(len(words.forms) + 1)
    is_cue = scores > significance_cutoff
    # Every toxic document contains an insult, so use a lower cutoff for its top-scoring word.
    top_word_ids = _top_word_per_toxic_text(doc_words, toxic, scores)
    is_cue[top_word_ids] = scores[top_word_ids] > significance_cutoff / 2

    is_labeled = ~toxic[doc_indices] | (
        np.bincount(words.owners[is_cue[words.ids]], minlength=len(sentences)) > 0
    )
    return sentences.filter(is_labeled), toxic[doc_indices][is_labeled]


def fit_on_sentences(
    sentences: pa.Array,
    toxic: np.ndarray,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    max_landmarks: int = 900,
    cost: float = 10.0,
) -> KernelSvm:
    """Train an SVM on a sample of labeled sentences, using at most `max_landmarks` words as landmarks.

    Each refit takes the top-scoring word of every toxic sentence as a positive and adds hard negatives,
    the clean words that the previous model scored highest. Landmarks are drawn from the most frequent
    positives, then the earliest hard negatives, then the most frequent clean words.
    """
    words = _extract_distinct_candidates(sentences)
    clean_counts = np.bincount(
        words.ids[~toxic[words.owners]], minlength=len(words.forms)
    )
    if not clean_counts.any() or not toxic[words.owners].any():
        return _empty_svm()

    negatives_per_refit = max_landmarks // 3
    margins = _score_toxic_association(words, toxic, np.ones(len(toxic)))
    common_ids = _top_k_indices(clean_counts, clean_counts > 0, negatives_per_refit)
    hard_ids = np.empty(0, np.int64)
    for _ in range(_REFITS):
        toxic_counts = np.bincount(
            _top_word_per_toxic_text(words, toxic, margins), minlength=len(words.forms)
        )
        pos_ids = _top_k_indices(toxic_counts, toxic_counts > 0, 4 * max_landmarks)
        neg_ids = np.union1d(common_ids, hard_ids)
        svm = fit_svm(
            kernel,
            words=words.forms[np.concatenate([pos_ids, neg_ids])],
            signs=np.repeat([1.0, -1.0], [len(pos_ids), len(neg_ids)]),
            costs=cost
            * np.sqrt(np.concatenate([toxic_counts[pos_ids], clean_counts[neg_ids]])),
            landmarks=words.forms[
                np.concatenate([pos_ids[: max_landmarks // 2], hard_ids, common_ids])[
                    :max_landmarks
                ]
            ],
        )
        margins = svm.margins(words.forms)
        is_new_error = (margins > MIN_MARGIN) & (clean_counts > 0)
        is_new_error[hard_ids] = False
        hard_ids = np.concatenate(
            [hard_ids, _top_k_indices(margins, is_new_error, negatives_per_refit)]
        )
    return svm


def _fit_sample(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("doc_id")
    training_data = sample["text"].combine_chunks(), np.asarray(sample["toxic"], bool)
    svm = fit_on_sentences(*label_sentences(*training_data))
    margin = calibrate(svm, *training_data).even_odds_margin
    return pa.table(
        {
            "slots": [svm.slots],
            "weights": [svm.weights],
            "bias": [svm.bias],
            "even_odds_margin": [margin],
        }
    )


def _empty_svm() -> KernelSvm:
    return KernelSvm(
        SubsequenceKernel(), np.empty(0, np.int64), np.empty(0), MIN_MARGIN
    )


def _text_margins(texts: pa.Array, svm: KernelSvm) -> np.ndarray:
    """Return the sum of each text's positive word margins, or its maximum margin if none is positive."""
    totals = [np.empty(0)]
    for chunk in chunk_by_size(texts, TEXT_BATCH_BYTES):
        words = _extract_word_candidates(chunk)
        margins = svm.margins(words.forms)[words.ids]
        max_margins = np.full(len(chunk), MIN_MARGIN)
        np.maximum.at(max_margins, words.owners, margins)
        totals.append(
            np.minimum(max_margins, 0)
            + np.bincount(words.owners, np.maximum(margins, 0), len(chunk))
        )
    return np.concatenate(totals)


def _extract_word_candidates(texts: pa.Array) -> _WordCandidates:
    """Extract word forms from all tokens and from joined runs of single characters, such as `i d i o t`."""
    words = split_words(texts)
    is_single_char = (np.fromiter(map(len, words.vocabulary), np.int64) == 1)[words.ids]
    bounds = np.append(
        run_starts(np.where(is_single_char, words.owners, -1)), len(is_single_char)
    )
    is_spelled_out = is_single_char[bounds[:-1]] & (
        np.diff(bounds) >= _MIN_SPELLED_LETTERS
    )
    starts = bounds[:-1][is_spelled_out]
    stops = bounds[1:][is_spelled_out]
    spelled_out = [
        "".join(words.vocabulary[i] for i in words.ids[start:stop])
        for start, stop in zip(starts, stops)
    ]

    forms, form_offsets = [], [0]
    for token in (*words.vocabulary, *spelled_out):
        forms += _get_token_forms(token)
        form_offsets.append(len(forms))
    form_offsets = np.array(form_offsets)
    token_ids = np.concatenate(
        [words.ids, len(words.vocabulary) + np.arange(len(spelled_out))]
    )
    occurrences, ids = expand_ranges(
        form_offsets[token_ids], form_offsets[token_ids + 1]
    )
    return _WordCandidates(
        np.array(forms, WORD_TYPE),
        ids,
        np.concatenate([words.owners, words.owners[starts]])[occurrences],
    )


def _get_token_forms(token: str) -> list[str]:
    """Return a token's letter runs and their concatenation, splitting long forms into overlapping windows."""
    if token.isalpha() and len(token) <= MAX_LETTERS:
        return [token]
    parts = _LETTERS_PATTERN.findall(token)
    stride = MAX_LETTERS // 2
    return [
        form[start : start + MAX_LETTERS]
        for form in dict.fromkeys([*parts, "".join(parts)])
        for start in range(0, max(len(form) - stride, 1), stride)
    ]


def _extract_distinct_candidates(texts: pa.Array) -> _WordCandidates:
    """Run `_extract_word_candidates` and deduplicate the forms, in chunks to keep memory near the result size."""
    form_to_id: dict[str, int] = {}
    ids = [np.empty(0, np.int32)]
    text_indices = [np.empty(0, np.int32)]
    text_offset = 0
    for chunk in chunk_by_size(texts, TEXT_BATCH_BYTES // 4):
        words = _extract_word_candidates(chunk)
        global_ids = np.array(
            [
                form_to_id.setdefault(form, len(form_to_id))
                for form in words.forms.tolist()
            ],
            np.int32,
        )
        ids.append(global_ids[words.ids])
        text_indices.append(words.owners.astype(np.int32) + text_offset)
        text_offset += len(chunk)
    return _WordCandidates(
        np.array(list(form_to_id), WORD_TYPE),
        np.concatenate(ids),
        np.concatenate(text_indices),
    )


def _score_toxic_association(
    words: _WordCandidates, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Score each form's association with toxic texts, either alone or pooled with forms that share its stem."""
    num_forms = len(words.forms)
    pairs = np.sort(words.owners.astype(np.int64) * num_forms + words.ids)
    text_indices, ids = np.divmod(pairs[run_starts(pairs)], max(num_forms, 1))
    counts = np.stack(
        [
            np.bincount(ids, (weights * mask)[text_indices], num_forms)
            for mask in (toxic, ~toxic)
        ]
    )
    if not counts.sum(axis=1).all():
        return np.zeros(num_forms)
    scores = _log_likelihood_ratios(counts)
    for stem_length in _STEM_LETTERS:
        stems = np.unique(words.forms.astype(f"U{stem_length}"), return_inverse=True)[1]
        pooled = _log_likelihood_ratios(
            np.stack([np.bincount(stems, class_counts) for class_counts in counts])
        )[stems]
        scores = np.where(scores > 0, np.maximum(scores, pooled), 0)
    return scores


def _log_likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-likelihood ratios from toxic and clean counts, returning 0 for terms that are not mostly toxic."""
    observed = counts / counts.sum(axis=0)
    expected = counts.sum(axis=1, keepdims=True) / counts.sum()
    ratios = (counts * np.log(np.where(counts > 0, observed / expected, 1))).sum(axis=0)
    return np.where(observed[1] < expected[1] / 2, ratios, 0)


def _top_word_per_toxic_text(
    words: _WordCandidates, toxic: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the id of the top-scoring form in each toxic text."""
    ids = words.ids[toxic[words.owners]]
    text_indices = words.owners[toxic[words.owners]]
    order = np.lexsort((-scores[ids], text_indices))
    return ids[order[run_starts(text_indices[order])]]


def _top_k_indices(values: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    candidates = np.flatnonzero(eligible)
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]
