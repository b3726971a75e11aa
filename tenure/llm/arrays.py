"""Shared NumPy and Arrow helpers that operators use inside executor tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: token i is `vocabulary[ids[i]]` and belongs to text `owners[i]`."""

    vocabulary: list[str]
    ids: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them on whitespace. Null texts produce no tokens."""
    token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    tokens = pc.list_flatten(token_lists)
    is_nonempty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_nonempty)
    return TokenizedTexts(
        to_string_list(encoded.dictionary),
        encoded.indices.to_numpy(),
        text_indices.to_numpy(),
    )


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert to a Python list via NumPy, which is several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def chunk_by_size(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts. A chunk may exceed `max_bytes` by less than one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for start, stop in iter_run_bounds((np.cumsum(sizes) - sizes) // max_bytes):
        yield texts[start:stop]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of consecutive equal values."""
    starts = run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix with one row per list, right-padded with zeros to `width`."""
    values = np.asarray(pc.list_flatten(vectors))
    lengths = np.asarray(pc.list_value_length(vectors))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    padded = np.zeros((len(lengths), width), values.dtype)
    padded[np.arange(width) < lengths[:, None]] = values
    return padded


def to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())
