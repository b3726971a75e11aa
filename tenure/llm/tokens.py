"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tenure.llm.arrays import to_string_list

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 48 * 2**20
_WORD_BATCH_SIZE = 256
_SEPARATOR = " ~ "


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without adding special tokens.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a text's ids are the concatenated
    ids of its words. In that case each distinct word is encoded once, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids = self._ids(_SEPARATOR)
        has_word_suffix = bool(
            json.loads(definition)["model"].get("end_of_word_suffix")
        )
        self._by_word = (
            has_word_suffix
            and not self._ids(" \t\n\v\f\r")
            and len(self._divider_ids) == 1
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if not self._by_word:
            return (np.array(self._ids(text.as_py()), ID_TYPE) for text in texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.take(word_lists.offsets).to_pylist()
        return (ids[start:stop] for start, stop in pairwise(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. Cache misses are encoded, and cached until the size limit is reached."""
        hit_indices = pc.indices_nonzero(pc.is_in(self._known_words, words))
        hits = self._known_words.take(hit_indices)
        hit_ids = self._known_ids.take(hit_indices)
        misses = words.filter(pc.invert(pc.is_in(words, hits))).cast(hits.type)
        batches = (
            to_string_list(misses[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        miss_ids = list(map(self._word_ids, batches))
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, misses])
            self._known_ids = pa.concat_arrays([self._known_ids, *miss_ids])
        return pa.concat_arrays([hit_ids, *miss_ids]).take(
            pc.index_in(words, pa.concat_arrays([hits, misses]))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_ids(self, words: Sequence[str]) -> pa.Array:
        """Return each word's token ids, using a single tokenizer call unless a word contains the separator token."""
        ids = np.array(self._ids(_SEPARATOR.join([*words, ""])), ID_TYPE)
        separator_indices = np.flatnonzero(ids == self._divider_ids[0])
        if len(separator_indices) == len(words):
            ids = np.delete(ids, separator_indices)
            end_offsets = separator_indices - np.arange(len(words))
        else:
            ids_per_word = list(map(self._ids, words))
            ids = np.fromiter(chain(*ids_per_word), ID_TYPE)
            end_offsets = np.cumsum(list(map(len, ids_per_word)))
        return pa.LargeListArray.from_arrays(np.append(0, end_offsets), ids)
