import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tenure.llm import packing
from tenure.llm.bin_packing import (
    best_fit_decreasing,
    fix_dominant_bins,
    pack_histogram,
)
from tenure.llm.tokens import Encoder
from tests.llm.corpus import make_documents, make_df, generate_text
from tests.tables import assert_same_rows, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's é ́x İ ΟΔΟΣ 12 34\x1c5 日本語 🙂",
    "a<|endoftext|>b ~ c~",
    "!" * 500,
]


def tokenizer_file(name="word_bpe_49k.json"):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("Set TOKENIZER_DIR to the folder of the vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expand_bins(plan):
    return [
        [length for length, copies in bins.contents for _ in range(copies)]
        for bins in plan
        for _ in range(bins.count)
    ]


@cache
def fewest_bins(items, capacity, room=0):
    """Return the minimum number of bins by brute force over all item permutations."""
    bin_counts = []
    for index, item in enumerate(items):
        remaining = items[:index] + items[index + 1 :]
        needs_new_bin = item > room
        bin_counts.append(
            needs_new_bin
            + fewest_bins(
                remaining, capacity, (capacity if needs_new_bin else room) - item
            )
        )
    return min(bin_counts, default=0)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_bin_sizes = random.Random(0), Counter()
    for _ in range(400):
        count = rng.randint(1, 8)
        items = sorted(
            rng.randint(rng.choice([1, 5, 7]), rng.choice([12, 18, 30]))
            for _ in range(count)
        )
        fixed_bins, remaining_histogram = fix_dominant_bins(
            np.bincount(items, minlength=31)
        )
        remaining = tuple(np.repeat(np.arange(31), remaining_histogram).tolist())
        assert sorted(sum(expand_bins(fixed_bins), list(remaining))) == items
        assert len(expand_bins(fixed_bins)) + fewest_bins(remaining, 30) == fewest_bins(
            tuple(items), 30
        )
        fixed_bin_sizes.update(map(len, expand_bins(fixed_bins)))
    assert set(fixed_bin_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        items, free_capacities = [
            rng.randint(1, rng.choice([5, 20, 40])) for _ in range(rng.randint(1, 200))
        ], []
        for item in sorted(items, reverse=True):
            best_fit = min(
                (free for free in free_capacities if free >= item), default=None
            )
            if best_fit is not None:
                free_capacities.remove(best_fit)
            free_capacities.append((best_fit or 40) - item)
        bins = expand_bins(best_fit_decreasing(np.bincount(items, minlength=41)))
        assert sorted(40 - sum(contents) for contents in bins) == sorted(
            free_capacities
        )
        assert sorted(sum(bins, [])) == sorted(items)


def test_plan_size_and_padding_stay_bounded_at_scale():
    histogram = {
        length: int(10**11 * np.exp(-length / 600) / 600) for length in range(1, 2049)
    }
    plan = pack_histogram(histogram, 2048)
    assert sum(len(bins.contents) for bins in plan) < 20_000
    assert sum(bins.count for bins in plan) * 2048 < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(1, 2000)] * 2
    encoded = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoded] == expected


def test_sequences_contain_each_piece_once_without_gaps(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((10 + seed, generate_text(seed, seed % 23)) for seed in range(150)),
    ]
    rows += [
        (200, "a " * 63),
        (201, "a " * 64),
        (202, generate_text(0, 5000)),
        (None, "no id"),
        *[(203, "again")] * 70,
    ]
    tokenizer, expected = Tokenizer.from_file(tokenizer_file()), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(make_documents(spark, rows), tokenizer_file(), 64),
        64,
    )
    assembled = collect_rows(
        packing.assemble_sequences(packed_df), "sequence_id", "ids"
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in assembled
    }
    placements = collect_rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (*piece, sequences[sequence_id][offset : offset + length])
        for *piece, sequence_id, offset, length in placements
    ]
    assert_same_rows(actual, expected)
    total_tokens = sum(len(ids) for *_, ids in expected)
    assert (
        len({row[3:5] for row in placements}) == len(placements)
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert (
        max(map(len, sequences.values())) == 64
        and len(sequences) <= total_tokens / 64 + 2
    )


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            packing.pack_pieces(
                packing.tokenize_and_split(
                    make_documents(spark, []), tokenizer_file(), 64
                ),
                64,
            )
        )
        == []
    )
