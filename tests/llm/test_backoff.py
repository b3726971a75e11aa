import math
from collections import Counter

import pyarrow as pa
import pytest

from tenure.llm import backoff, ngram_blocks
from tests.llm.corpus import make_documents, generate_text
from tests.tables import assert_same_rows, collect_rows


def words_of(text):
    return tuple((text or "").lower().split())


def brute_force(corpus, rows, order, left_out):
    counts = Counter(
        words[start : start + size]
        for words in map(words_of, corpus)
        for size in range(order + 1)
        for start in range(len(words) - max(size, 1) + 1)
    )
    for doc_id, text in rows:
        words, log_score, backoffs = words_of(text), 0.0, 0
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            factor = 1.0
            while len(ngram) > 1 and counts[ngram] <= left_out:
                ngram = ngram[1:]
                factor = factor * 0.4
                backoffs = backoffs + 1
            log_score += math.log10(
                factor
                * max(counts[ngram] - left_out, 1)
                / max(counts[ngram[:-1]] - left_out, 1)
            )
        yield doc_id, len(words), backoffs, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


@pytest.mark.parametrize("order, block_bytes", [(3, 20_000), (1, 10**6), (5, 10**6)])
def test_leave_one_out_scores_match_brute_force(spark, order, block_bytes):
    rows = [(seed, generate_text(seed, 10 * seed)) for seed in range(30)] + [
        (40, "the same old line")
    ] * 20
    rows += [
        (50, None),
        (51, " \n "),
        (None, "ÜL ba BA"),
        (52, "once"),
        (53, generate_text(99, 20_000)),
    ]
    result = backoff.score_against_corpus(
        make_documents(spark, rows), order, block_bytes
    )
    assert_same_rows(
        result, brute_force([text for _, text in rows], rows, order, left_out=1)
    )


def test_heavily_duplicated_row_does_not_skew_block_size(spark, monkeypatch):
    explode_block = backoff.explode_block

    def explode_with_row_limit(order, buckets, block):
        if block.num_rows > 20:
            raise MemoryError(f"A block of {block.num_rows} rows")
        return explode_block(order, buckets, block)

    monkeypatch.setattr(backoff, "explode_block", explode_with_row_limit)
    monkeypatch.setattr(backoff, "_MAX_REPEATS", 64)
    rows = (
        [(1, generate_text(1, 30))] * 200
        + [(None, None)] * 64
        + [(1, "ba ce"), (2, generate_text(2, 30))]
    )
    result = backoff.score_against_corpus(make_documents(spark, rows))
    assert_same_rows(
        result, brute_force([text for _, text in rows], rows, 3, left_out=1)
    )


def test_unseen_documents_back_off_to_lower_order_ngrams(spark):
    model = backoff.count_ngrams(
        make_documents(spark, [(1, "a b c a b d"), (2, "c d")])
    )
    assert model.table.count() == 1 + 4 + 5 + 4
    scores = backoff.score_documents(
        make_documents(spark, [(1, "a b c d z"), (2, None)]), model, block_bytes=4
    )
    expected = math.log10(2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2) * (0.4 * 0.4 * 1 / 8))
    assert_same_rows(
        scores, [(1, 5, 3, expected, 10 ** (-expected / 5)), (2, 0, 0, 0.0, None)]
    )


def test_empty_corpus_returns_no_rows_and_empty_model(spark):
    empty_df = make_documents(spark, [])
    assert collect_rows(backoff.score_against_corpus(empty_df)) == []
    scores = backoff.score_documents(
        make_documents(spark, [(1, "a b")]), backoff.count_ngrams(empty_df)
    )
    assert_same_rows(scores, brute_force([], [(1, "a b")], 3, left_out=0))


def test_block_is_tokenized_and_emitted_in_small_batches(monkeypatch):
    rows = [(seed, generate_text(seed, 2000)) for seed in range(200)] + [
        (200, ""),
        (201, "a b c d e"),
    ]
    block = pa.Table.from_pylist(
        [
            {"doc_id": doc_id, "text": text, "repeats": 1, "block": 0}
            for doc_id, text in rows
        ]
    )
    split_words = ngram_blocks.split_words
    input_sizes = []

    def split_words_spy(texts):
        input_sizes.append(texts.nbytes)
        return split_words(texts)

    monkeypatch.setattr(ngram_blocks, "split_words", split_words_spy)
    count_batches = list(
        ngram_blocks.count_blocks(3, 1, backoff.BLOCK_BYTES, iter(block.to_batches(50)))
    )
    ngram_counts = ngram_blocks.sum_counts(2, pa.Table.from_batches(count_batches))
    joined = ngram_blocks.join_bucket(
        ngram_blocks.explode_block(3, 1, block), ngram_counts
    )
    scores = ngram_blocks.score_block(3, 0.4, 1, block, joined).drop_columns("repeats")

    assert max(input_sizes) < 2**20 < block.nbytes
    assert (
        max(batch.nbytes for batch in count_batches)
        < 2**20
        < sum(batch.nbytes for batch in count_batches)
    )
    expected = brute_force([text for _, text in rows], rows, 3, left_out=1)
    assert_same_rows(
        [tuple(row.values()) for row in scores.to_pylist()],
        [row[:4] for row in expected],
    )
