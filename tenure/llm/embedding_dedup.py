"""Near-duplicate detection for embeddings using learned binary codes and multi-index hashing.

Exact duplicates are collapsed first. Each distinct vector is then indexed in every hash table by
its label and a substring of its code. The hash buckets (cells) are searched twice: first using only
the codes, then using the vectors of rows that had a candidate, so most vectors skip that shuffle.
An oversized cell is split into parts, and each pair of parts (a tile) is processed independently.
Tiles return link counts and one edge per vector instead of all matching pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tenure.llm.arrays import to_list_array, matrix
from tenure.llm.binary_codes import BinaryCodes, fit_codes, normalize_rows
from tenure.llm.components import connected_components, star_edges
from tenure.llm.frames import bounded_sample, is_finite, split_large_groups
from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

_MAX_KEY_BITS = 30
_CELL_KEYS = ["label", "table", "key"]
_TILE_KEYS = [*_CELL_KEYS, "low_part", "high_part"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.995,
    sample_rows: int = 10_000,
    part_rows: int = 1024,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row (vec_id, embedding, label).

    Vectors with the same label are linked if their cosine similarity, in double precision, is at
    least `min_cosine`. There are no false positives. The index is sized to reach `recall` for pairs
    at the threshold, with higher recall for more similar pairs. It is fitted on at most `sample_rows`
    vectors but covers every vector. `component_id` is the smallest id in the connected component.

    A row with a null id or label, or a null, zero or non-finite vector, has no links and is kept.
    Shorter vectors are zero-padded. Duplicate rows are each returned and count as copies; a shared
    id alone does not link rows. Other columns are ignored, and empty input gives empty output.
    """
    is_valid = (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite("embedding")
    )
    is_valid &= exists("embedding", lambda component: component != 0)
    digest = struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    distinct_vectors = materialize(
        embeddings.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").cast("long").alias("first_id"), count("*").alias("copies"))
        .withColumns({"digest": digest, "node": monotonically_increasing_id()})
    )

    codes = _fit_codes_on_sample(
        distinct_vectors, min_cosine, recall, sample_rows, cell_rows=part_rows / 2
    )
    edges = materialize(
        _build_similarity_edges(distinct_vectors, codes, min_cosine, part_rows)
    )
    components = connected_components(edges.select("node", "other"))
    linked_vectors = distinct_vectors.join(components, "node")
    component_ids = materialize(
        linked_vectors.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    )
    results = materialize(
        distinct_vectors.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(lookup_join(components, component_ids, ["component"]), "node", "left")
        .select(
            "digest",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("smallest_id", "first_id").alias("component_id"),
        )
    )

    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        embeddings.select("vec_id", when(is_valid, digest).alias("digest")),
        results,
        ["digest"],
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _fit_codes_on_sample(
    distinct_vectors: DataFrame,
    min_cosine: float,
    recall: float,
    sample_rows: int,
    cell_rows: float,
) -> BinaryCodes:
    """Fit binary codes whose keys partition the largest label group into cells of about `cell_rows` vectors."""
    label_stats = distinct_vectors.groupBy("label").agg(
        count("*").alias("rows"), F.max(size("embedding")).alias("width")
    )
    total_rows, max_label_rows, dim = label_stats.agg(
        F.sum("rows"), F.max("rows"), F.max("width")
    ).first()
    if not total_rows:
        return BinaryCodes(np.zeros(1), np.zeros((1, 1)), key_bits=1)
    sample = (
        bounded_sample(distinct_vectors, "digest", sample_rows, total_rows)
        .select("embedding")
        .toArrow()
    )
    key_bits = min(
        max(math.ceil(math.log2(max_label_rows / cell_rows)), 4), _MAX_KEY_BITS
    )
    return fit_codes(
        normalize_rows(matrix(sample["embedding"], dim)), key_bits, min_cosine, recall
    )


def _build_similarity_edges(
    distinct_vectors: DataFrame, codes: BinaryCodes, min_cosine: float, part_rows: int
) -> DataFrame:
    """Return one row per tile and linked `node`, with its `links` count and component root (`other`) in that tile."""

    @arrow_udf("array<int>")
    def encode(vectors: pa.Array) -> pa.Array:
        return to_list_array(codes.keys(normalize_rows(matrix(vectors, codes.width))))

    encoded = materialize(
        distinct_vectors.select("node", "label", encode("embedding").alias("keys"))
    )
    indexed = split_large_groups(
        encoded.select("*", posexplode("keys").alias("table", "key")),
        _CELL_KEYS,
        "node",
        part_rows,
    )
    tiles = indexed.withColumn(
        "partner", explode(sequence(lit(0), col("parts") - 1))
    ).select(
        *_CELL_KEYS,
        least("part", "partner").alias("low_part"),
        greatest("part", "partner").alias("high_part"),
        "part",
        "node",
        "keys",
    )
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _filter_candidate_rows(codes, tile), tiles.schema
    )
    with_vectors = candidates.join(
        distinct_vectors.select("node", "embedding", "copies"), "node"
    )
    return with_vectors.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _rerank(codes, min_cosine, tile),
        "node long, other long, links long",
    )


def _find_candidate_pairs(
    codes: BinaryCodes, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices for a tile's two parts and a mask of the pairs within the Hamming radius.

    Pairs that share a key in an earlier table are excluded to avoid double counting.
    """
    table_idx, low_part, high_part = (
        tile[name][0].as_py() for name in ("table", "low_part", "high_part")
    )
    parts = tile["part"].to_numpy()
    keys = matrix(tile["keys"], codes.tables)
    low_idx = np.flatnonzero(parts == low_part)
    high_idx = np.flatnonzero(parts == high_part)
    is_candidate = codes.distances(keys[low_idx], keys[high_idx]) <= codes.radius
    if low_part == high_part:
        is_candidate = np.triu(is_candidate, 1)
    low_mask = is_candidate.any(axis=1)
    high_mask = is_candidate.any(axis=0)
    low_idx = low_idx[low_mask]
    high_idx = high_idx[high_mask]
    is_candidate = is_candidate[low_mask][:, high_mask]
    for earlier_keys in keys.T[:table_idx]:
        is_candidate &= earlier_keys[low_idx, None] != earlier_keys[high_idx]
    return low_idx, high_idx, is_candidate


def _filter_candidate_rows(codes: BinaryCodes, tile: pa.Table) -> pa.Table:
    low_idx, high_idx, is_candidate = _find_candidate_pairs(codes, tile)
    return tile.take(
        np.union1d(
            low_idx[is_candidate.any(axis=1)], high_idx[is_candidate.any(axis=0)]
        )
    )


def _rerank(codes: BinaryCodes, min_cosine: float, tile: pa.Table) -> pa.Table:
    low_idx, high_idx, is_candidate = _find_candidate_pairs(codes, tile)
    unit_vectors = normalize_rows(matrix(tile["embedding"], codes.width))
    is_linked = is_candidate & (
        unit_vectors[low_idx] @ unit_vectors[high_idx].T >= min_cosine
    )
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(node_ids), np.int64)
    link_counts[low_idx] += is_linked @ copies[high_idx]
    link_counts[high_idx] += copies[low_idx] @ is_linked
    low_matches, high_matches = np.nonzero(is_linked)
    row_idx, roots = star_edges(low_idx[low_matches], high_idx[high_matches])
    return pa.table(
        {
            "node": node_ids[row_idx],
            "other": node_ids[roots],
            "links": link_counts[row_idx],
        }
    )
