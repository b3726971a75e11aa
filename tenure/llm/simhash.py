"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within a small Hamming distance match exactly on some of their bit blocks. Each distinct
fingerprint is therefore indexed under every block combination and compared only against the tree of
fingerprints that match it on those blocks. Trees are built on the executors in shards of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tenure.llm.bk_tree import BKForest
from tenure.llm.components import EDGES_SCHEMA, connected_components, star_edges
from tenure.llm.frames import (
    document_key,
    limit_arrow_batch_size,
    replicate_rows,
    split_large_groups,
)
from tenure.operators.skew import lookup_join, repartition_for_cores
from tenure.sources.files import input_bytes
from tenure.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16 - 1
_PROBE_BATCH_SIZE = 1024
_TYPICAL_TREE_NODES = 256
_SHARD_KEYS = ["mask", "shard", "part"]
_TREES_SCHEMA = "mask long, shard long, part int, parts int, fingerprints array<long>, edges array<int>"


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long, by a strict bitwise majority vote over its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Duplicate shingles count each time.
    Text with fewer than `shingle_words` words forms one shingle; null text or text with no words returns 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(coalesce(text, lit("")).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **search_options: int,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest non-null id in the connected component. Null and empty texts form
    one group. Duplicate rows are preserved, and other columns are ignored. Empty input returns an
    empty result. `search_options` are passed to `build_hamming_edges`.
    """
    groups = _assign_groups(
        docs, col("doc_id"), shingle_words, max_distance, **search_options
    )
    return groups.selectExpr(
        "key AS doc_id", "node AS fingerprint", "first_key AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Grouping depends only on text: rows that share an id are all kept if their texts are dissimilar,
    and duplicate rows are reduced to one. Null ids sort last, and ties are broken by a hash of the text.
    """
    key = document_key(isnull("doc_id").alias("lacks_id"), "doc_id")
    canonical_rows = _assign_groups(docs, key, shingle_words, max_distance).filter(
        "key = first_key"
    )
    return replicate_rows(
        docs,
        key,
        canonical_rows.groupBy("key").agg(
            count("*").alias("rows"), lit(1).alias("copies")
        ),
    )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_nodes: int = 4096,
    broadcast_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Build edges over distinct fingerprints (`node`) with the same connectivity as all pairs within `max_distance`.

    A shard with more than `shard_nodes` fingerprints is split into parts, and each part probes its
    own trees and those of later parts in separate tasks. Probes are joined to trees with a broadcast
    join if the tree files total at most `broadcast_bytes`, and with a sort-merge join otherwise.
    """
    num_fingerprints = fingerprints.count()
    num_shards = max(1, math.ceil(2 * num_fingerprints / shard_nodes))
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in block_masks(max_distance, num_fingerprints)
        )
    )
    index_entries = fingerprints.withColumn("mask", explode(masks))
    index_entries = index_entries.withColumn(
        "shard", pmod(xxhash64(expr("node & mask")), lit(num_shards))
    )
    shard_parts = split_large_groups(
        index_entries, ["mask", "shard"], "node", shard_nodes
    )
    trees = materialize(
        shard_parts.groupBy(*_SHARD_KEYS).applyInArrow(
            _build_shard_forest, _TREES_SCHEMA
        )
    )

    target_parts = explode(sequence("part", col("parts") - 1))
    probes = trees.select(
        "mask", "shard", target_parts.alias("part"), col("fingerprints").alias("probes")
    )
    hinted_trees = (
        broadcast(trees)
        if input_bytes(trees) <= broadcast_bytes
        else trees.hint("merge")
    )
    return (
        probes.repartition(*_SHARD_KEYS)
        .join(hinted_trees, _SHARD_KEYS)
        .mapInArrow(partial(_search_shards, radius=max_distance), EDGES_SCHEMA)
    )


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `max_distance` match under at least one.

    More blocks produce more masks, each covering more bits. Uses the fewest blocks that keep the trees
    small for `num_fingerprints` random fingerprints. The block count does not affect which pairs are found.
    """
    target_bits = math.log2(max(num_fingerprints / _TYPICAL_TREE_NODES, 2))
    num_blocks = max(
        max_distance + 1, math.ceil(_BITS * max_distance / (_BITS - target_bits))
    )
    blocks = [
        sum(1 << bit for bit in range(first_bit, _BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.unique(np.array(masks, np.uint64)).view(np.int64).tolist()


def _assign_groups(
    docs: DataFrame,
    key: Column,
    shingle_words: int,
    max_distance: int,
    **search_options: int,
) -> DataFrame:
    """Return each row's `key`, its fingerprint (`node`) and the smallest key in its group (`first_key`)."""
    texts = limit_arrow_batch_size(repartition_for_cores(docs.select("doc_id", "text")))
    fingerprints = materialize(
        texts.select(key.alias("key"), simhash("text", shingle_words).alias("node"))
    )
    distinct_nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        build_hamming_edges(
            distinct_nodes.select("node"), max_distance, **search_options
        )
    )
    component_keys = materialize(
        distinct_nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("key").alias("first_key"))
    )
    labelled_nodes = distinct_nodes.join(
        lookup_join(components, component_keys, ["component"]), "node", "left"
    )
    canonical_keys = materialize(
        labelled_nodes.select("node", coalesce("first_key", "key").alias("first_key"))
    )
    return lookup_join(fingerprints, canonical_keys, ["node"])


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(shingle_size)
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _build_shard_forest(rows: pa.Table) -> pa.Table:
    mask = rows["mask"].to_numpy().view(np.uint64)[0]
    forest = BKForest.grow(mask, rows["node"].to_numpy().view(np.uint64))
    shard = rows.select([*_SHARD_KEYS, "parts"]).slice(0, 1)
    shard = shard.append_column(
        "fingerprints", pa.array([forest.fingerprints.view(np.int64)])
    )
    return shard.append_column("edges", pa.array([forest.edges]))


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = batch["mask"].to_numpy().view(np.uint64)
        for mask, fingerprints, edges, probes in zip(
            masks, batch["fingerprints"], batch["edges"], batch["probes"]
        ):
            forest = BKForest(
                mask,
                fingerprints.values.to_numpy().view(np.uint64),
                edges.values.to_numpy(),
            )
            probes = probes.values.to_numpy().view(np.uint64)
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                left, right = forest.search(
                    probes[start : start + _PROBE_BATCH_SIZE], radius
                )
                if (is_distinct := left != right).any():
                    nodes, roots = star_edges(
                        left[is_distinct].view(np.int64),
                        right[is_distinct].view(np.int64),
                    )
                    yield pa.record_batch({"node": nodes, "other": roots})
