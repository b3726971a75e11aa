"""Executor-side functions that process document blocks and n-gram buckets for `tenure.llm.backoff`.

An n-gram is identified by its bucket and a 48-bit key within that bucket, both derived from a 64-bit hash.

Text processing needs many times the input size in memory, and Python workers retain their peak allocation.
Blocks are therefore tokenized, hashed, packed and scored in slices; only the hashes are held in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tenure.llm.arrays import chunk_by_size, run_starts, split_words

# The empty n-gram is counted once per word, so the count table also stores the corpus size.
_EMPTY_NGRAM_HASH = np.uint64(0)

# Byte widths of a packed key, a per-block count and a corpus-wide count.
_KEY_BYTES = 6
_BLOCK_COUNT_BYTES = 4
_TOTAL_BYTES = 6

_SLICE_BYTES = 2**19
_SLICE_LENGTH = 2**16


def count_blocks(
    order: int, buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct n-grams and their counts, by bucket, for each text block in a partition."""
    for texts in _iter_text_blocks(batches, block_bytes):
        yield from _count_block(order, buckets, texts)


def sum_counts(min_count: int, partial_counts: pa.Table) -> pa.Table:
    """Aggregate one bucket's partial counts into count table rows, dropping n-grams below `min_count`."""
    ngram_keys = _unpack(partial_counts["grams"], _KEY_BYTES)
    counts = _unpack(partial_counts["counts"], _BLOCK_COUNT_BYTES)[
        np.argsort(ngram_keys)
    ]
    ngram_keys.sort()
    starts = run_starts(ngram_keys)
    counts = np.add.reduceat(counts, starts)
    meets_min_count = counts >= min_count
    bucket = pa.repeat(partial_counts["bucket"][0], meets_min_count.sum())
    return pa.table(
        {
            "bucket": bucket,
            "gram": ngram_keys[starts[meets_min_count]],
            "count": counts[meets_min_count],
        }
    )


def explode_block(order: int, buckets: int, block: pa.Table) -> pa.Table:
    """Return the distinct n-grams of a document block, with one row per bucket."""
    bucket_ids, _, packed_keys = _split_by_bucket(
        _count_ngram_hashes(block["text"], order)[0], buckets
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_ids)),
            "bucket": bucket_ids,
            "grams": packed_keys,
        }
    )


def join_bucket(exploded: pa.Table, table: pa.Table) -> pa.Table:
    """Left join on the n-gram key, returning each packed row's counts in the same order (0 if unmatched)."""
    table = table.sort_by("gram")
    # Append a sentinel row, larger than any key, for unmatched n-grams to point to.
    lookup_keys = np.append(table["gram"].to_numpy(), 2**62)
    lookup_counts = np.append(table["count"].to_numpy(), 0)
    ngram_keys = _unpack(exploded["grams"], _KEY_BYTES)
    indices = np.searchsorted(lookup_keys, ngram_keys)
    indices[lookup_keys[indices] != ngram_keys] = -1
    keys_per_row = np.asarray(pc.binary_length(exploded["grams"])) // _KEY_BYTES
    counts = _pack(
        lookup_counts[indices], np.cumsum(keys_per_row) - keys_per_row, _TOTAL_BYTES
    )
    return exploded.select(["block", "bucket"]).append_column("counts", counts)


def score_block(
    order: int, backoff: float, left_out: int, block: pa.Table, joined: pa.Table
) -> pa.Table:
    """Score each word in a block from its n-gram counts and sum the scores per document."""
    word_counts_by_slice, hashes = _hash_block_ngrams(block["text"], order)
    count_indices = _dense_rank(hashes)[1:]
    del hashes
    counts = _unpack(
        joined["counts"], _TOTAL_BYTES, np.argsort(joined["bucket"].to_numpy())
    )
    counts -= left_out

    slice_ends = np.cumsum(
        [order * word_counts.sum() for word_counts in word_counts_by_slice]
    )
    scores = pa.concat_tables(
        _score_slice(backoff, word_counts, slice_indices.reshape(order, -1), counts)
        for word_counts, slice_indices in zip(
            word_counts_by_slice, np.split(count_indices, slice_ends[:-1])
        )
    )
    return scores.add_column(0, "doc_id", block["doc_id"]).append_column(
        "repeats", block["repeats"]
    )


def _count_block(
    order: int, buckets: int, texts: pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    """Yield a block's n-gram counts by bucket.

    Batches are kept small because the executor copies each one several times. A bucket may span multiple batches.
    """
    hashes, counts = _count_ngram_hashes(texts, order)
    for span in _iter_slices(len(hashes)):
        bucket_ids, starts, packed_keys = _split_by_bucket(hashes[span], buckets)
        packed_counts = _pack(counts[span], starts, _BLOCK_COUNT_BYTES)
        yield pa.record_batch(
            {"bucket": bucket_ids, "grams": packed_keys, "counts": packed_counts}
        )


def _score_slice(
    backoff: float, words: np.ndarray, count_indices: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Score a slice of documents, given their word counts in `words`.

    `count_indices` indexes into `counts` and has the same layout as the hashes from `_hash_ngrams`.
    """
    doc_indices = np.repeat(np.arange(len(words)), words)
    ratios = np.maximum(counts[count_indices[0]], 1) / max(counts[0], 1)
    backoffs = np.zeros(len(doc_indices), np.int8)
    for context_len in range(1, len(count_indices)):
        has_context = count_indices[context_len] > 0
        matched = np.flatnonzero(has_context & (counts[count_indices[context_len]] > 0))
        ratios[matched] = counts[count_indices[context_len, matched]] / np.maximum(
            counts[count_indices[context_len - 1, matched - 1]], 1
        )
        backoffs += has_context
        backoffs[matched] = 0

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(words))

    return pa.table(
        {
            "words": words,
            "backoffs": sum_by_document(backoffs).astype(np.int64),
            "log10_score": sum_by_document(
                np.log10(ratios) + backoffs * math.log10(backoff)
            ).astype(np.float64),
        }
    )


def _iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.ChunkedArray]:
    """Rechunk a partition's texts into blocks of about `block_bytes`, regardless of the input batch size."""
    remainder = []
    for batch in batches:
        pending = [chunk for block in remainder for chunk in block.chunks]
        blocks = list(
            chunk_by_size(pa.chunked_array([*pending, batch["text"]]), block_bytes)
        )
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder


def _hash_block_ngrams(
    texts: pa.ChunkedArray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each slice's per-document word counts and a flat array of n-gram hashes.

    The array holds the empty n-gram hash, followed by the hashes from `_hash_ngrams` for each slice.
    """
    # Allocate for the worst case, where every word is one letter. Pages that are never written use no memory.
    max_words = (pc.sum(pc.binary_length(texts), min_count=0).as_py() + len(texts)) // 2
    hashes = np.empty(1 + order * max_words, np.uint64)
    hashes[0], end, word_counts_by_slice = _EMPTY_NGRAM_HASH, 1, []
    for text_slice in chunk_by_size(texts, _SLICE_BYTES):
        doc_indices, slice_hashes = _hash_ngrams(text_slice.combine_chunks(), order)
        word_counts_by_slice.append(np.bincount(doc_indices, minlength=len(text_slice)))
        hashes[end : end + slice_hashes.size] = slice_hashes.ravel()
        end += slice_hashes.size
    return word_counts_by_slice, hashes[:end]


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document index and a hash matrix whose row n - 1 holds the n-gram ending at each word.

    Positions with too few preceding words in the document get the empty n-gram hash.
    """
    words = split_words(texts)
    hashes = np.full((order, len(words.ids)), _EMPTY_NGRAM_HASH)
    hashes[0] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words.vocabulary)), np.uint64
    )[words.ids]
    for context_len in range(1, order):
        hashes[context_len, context_len:] = _mix_hashes(
            _mix_hashes(hashes[context_len - 1, context_len - 1 : -1])
            + hashes[0, context_len:]
        )
        hashes[context_len, context_len:][
            words.owners[context_len:] != words.owners[:-context_len]
        ] = _EMPTY_NGRAM_HASH
    return words.owners, hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer. The multiplier is 2^64 divided by the golden ratio."""
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> 32)


def _count_ngram_hashes(
    texts: pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes and their counts, with the empty n-gram first."""
    word_counts_by_slice, hashes = _hash_block_ngrams(texts, order)
    hashes.sort()
    is_first = _is_first_occurrence(hashes)
    counts = np.empty(len(hashes) + 1, np.int32)
    num_distinct = 0
    for span in _iter_slices(len(hashes)):
        starts = span.start + np.flatnonzero(is_first[span])
        (
            hashes[num_distinct : num_distinct + len(starts)],
            counts[num_distinct : num_distinct + len(starts)],
        ) = (hashes[starts], starts)
        num_distinct += len(starts)
    counts[num_distinct] = len(hashes)
    for span in _iter_slices(num_distinct):
        counts[span] = np.diff(counts[span.start : span.stop + 1])
    counts[0] = sum(word_counts.sum() for word_counts in word_counts_by_slice)
    return hashes[:num_distinct], counts[:num_distinct]


def _dense_rank(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash. Overwrites `hashes` to save memory."""
    sort_indices = np.argsort(hashes)
    hashes.sort()
    is_first = _is_first_occurrence(hashes)
    last_rank = -1
    for span in _iter_slices(len(hashes)):
        ranks = last_rank + np.cumsum(is_first[span])
        hashes[sort_indices[span]], last_rank = ranks, ranks[-1]
    del sort_indices
    return hashes.astype(np.int32)


def _is_first_occurrence(sorted_hashes: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])


def _iter_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + _SLICE_LENGTH, size))
        for start in range(0, size, _SLICE_LENGTH)
    )


def _split_by_bucket(
    sorted_hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the ids, start offsets and packed keys of the non-empty buckets. Buckets are equal-width hash ranges.

    Overwrites the hashes with their keys.
    """
    bucket_ids, starts = [], []
    for span in _iter_slices(len(sorted_hashes)):
        slice_hashes = sorted_hashes[span]
        slice_bucket_ids = ((slice_hashes >> 32) * buckets >> 32).view(np.int64)
        first_indices = run_starts(slice_bucket_ids)
        bucket_ids.append(slice_bucket_ids[first_indices])
        starts.append(span.start + first_indices)
        slice_hashes[:] = slice_hashes * buckets >> 8 * (8 - _KEY_BYTES)
    bucket_ids = np.concatenate(bucket_ids)
    starts = np.concatenate(starts)
    first_indices = run_starts(bucket_ids)
    return (
        bucket_ids[first_indices],
        starts[first_indices],
        _pack(sorted_hashes, starts[first_indices], _KEY_BYTES),
    )


def _pack(values: np.ndarray, starts: np.ndarray, byte_width: int) -> pa.Array:
    """Pack the low `byte_width` bytes of each integer into a binary array, starting a new row at each of `starts`."""
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    low_bytes = np.ndarray(
        len(little_endian),
        f"V{byte_width}",
        little_endian,
        strides=little_endian.strides,
    ).copy()
    offsets = (np.append(starts, len(little_endian)) * byte_width).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(low_bytes)]
    )


def _unpack(
    packed: pa.ChunkedArray,
    byte_width: int,
    row_indices: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Decode `_pack` output into a flat integer array, optionally selecting and ordering rows by `row_indices`."""
    buffer = b"".join([*packed.to_numpy()[row_indices], bytes(8)])
    return np.ndarray(
        (len(buffer) - 8) // byte_width, "<i8", buffer, strides=(byte_width,)
    ) & (256**byte_width - 1)
