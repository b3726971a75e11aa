"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity.

Apply `tokenize_and_split`, `pack_pieces` and `assemble_sequences` in that order. Bin packing is
solved globally, but only the histogram of piece lengths is collected to the driver: pieces get row
numbers in length order, and each piece's position is looked up by its row number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenure.llm.arrays import chunk_by_size
from tenure.llm.bin_packing import BinGroup, pack_histogram
from tenure.llm.frames import TEXT_BATCH_BYTES, limit_arrow_batch_size, to_valid_utf8
from tenure.llm.tokens import ID_TYPE, Encoder
from tenure.operators.ordered import with_row_numbers
from tenure.operators.skew import repartition_for_cores
from tenure.sources.scratch import materialize

_PIECE_BATCH_SIZE = 512
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each row (doc_id, text) into pieces with `doc_id`, `piece`, `start`, `length` and `ids`.

    `end_id` is appended to each document's tokens, so null or empty text yields only that id. Only
    documents longer than `capacity` are split, into full-length pieces and a remainder. `ids` holds
    little-endian unsigned 32-bit integers. Duplicate rows and null ids are processed normally, so
    every copy in a mix is packed. Other columns are ignored. Empty input returns an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    tokenize_partition = partial(
        _tokenize_and_split_batches, vocabulary, capacity, end_id
    )
    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8("text").alias("text"))
    return limit_arrow_batch_size(repartition_for_cores(texts)).mapInArrow(
        tokenize_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (doc_id, piece, length) of 1 to `capacity` tokens.

    Sequences that provably belong to an optimal packing are assigned first; the remaining pieces are
    packed with best-fit decreasing. Sequences are numbered from 0 and filled contiguously. Pieces of
    equal length are assigned in `doc_id` order, so the result is deterministic. Existing
    `sequence_id` and `offset` columns are replaced, and all other columns are preserved.
    """
    # `arrival` is a tiebreaker for duplicate pieces, so even a large group of them can be spread across tasks.
    sort_cols = ["length", "doc_id", "piece", "arrival"]
    row_struct = struct(*pieces.drop("sequence_id", "offset")).alias("row")
    materialized_pieces = materialize(
        pieces.select(
            *sort_cols[:-1], monotonically_increasing_id().alias("arrival"), row_struct
        )
    )
    histogram = dict(materialized_pieces.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    position = _get_piece_position("number", pack_histogram(histogram, capacity))
    assignments = with_row_numbers(
        materialized_pieces.drop("row"), sort_cols, "number", first=0
    ).select("arrival", position.alias("place"))
    return materialized_pieces.join(assignments, "arrival").select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, `ids` and `pieces` (offset, length, doc_id, piece)."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    # A sequence's pieces come from different partitions, so map-side aggregation would not help.
    sequences = packed.repartition("sequence_id").groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    ).select(
        "sequence_id",
        "length",
        aggregate("parts", lit(b""), lambda acc, piece: concat(acc, piece.ids)).alias(
            "ids"
        ),
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _tokenize_and_split_batches(
    vocabulary: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    worker_cache = vocabulary.value
    encoder = worker_cache["encoder"] = worker_cache.get("encoder") or Encoder(
        worker_cache["definition"]
    )

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoded = chain.from_iterable(
            map(encoder.encode, chunk_by_size(batch["text"], TEXT_BATCH_BYTES))
        )
        for doc_id, tokens in zip(batch["doc_id"].to_pylist(), encoded):
            token_ids = np.append(tokens, end_id).astype(ID_TYPE)
            for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
                piece_tokens = token_ids[start : start + capacity]
                yield doc_id, piece_index, start, len(
                    piece_tokens
                ), piece_tokens.tobytes()

    for rows in batched(
        chain.from_iterable(map(iter_pieces, batches)), _PIECE_BATCH_SIZE
    ):
        yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)
    # The worker outlives the task, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def _get_piece_position(row_number_col: str, plan: Sequence[BinGroup]) -> Column:
    """Look up a piece's `sequence_id` and `offset` from its global row number in length order.

    The plan has one run of slots per piece length in each bin group. The number of runs is bounded
    by the capacity, regardless of the number of pieces.
    """
    runs, sequence_id = [], 0
    for bin_group in plan:
        offset = 0
        for length, pieces_per_bin in bin_group.contents:
            runs.append(
                (
                    length,
                    sequence_id,
                    offset,
                    pieces_per_bin,
                    pieces_per_bin * bin_group.count,
                )
            )
            offset += length * pieces_per_bin
        sequence_id += bin_group.count
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    lengths, first_sequence_ids, offsets, slots_per_sequence, run_sizes = columns
    first_row_numbers = np.cumsum(run_sizes) - run_sizes

    @arrow_udf("sequence_id long, offset long")
    def lookup_positions(row_numbers: pa.Array) -> pa.Array:
        run_index = (
            np.searchsorted(first_row_numbers, row_numbers.to_numpy(), side="right") - 1
        )
        sequence_index, slot = np.divmod(
            row_numbers.to_numpy() - first_row_numbers[run_index],
            slots_per_sequence[run_index],
        )
        positions = [
            first_sequence_ids[run_index] + sequence_index,
            offsets[run_index] + slot * lengths[run_index],
        ]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    return lookup_positions(row_number_col)
