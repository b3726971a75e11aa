"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

EDGES_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each `node` with a `component` label that identifies its connected component.

    `edges` has the columns `node` and `other`; nodes with only self-loops are omitted.
    The graph is contracted iteratively: each node is mapped to the node with the lowest hash among
    itself and its neighbours. Each iteration removes a constant fraction of the nodes regardless of
    topology, and needs only an aggregation and lookup joins, so neither high-degree nodes nor long
    chains slow it down. Once at most `edges_per_task` edges remain, a single task processes them.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while edges.count() > edges_per_task:
        contractions.append(_get_contraction_targets(edges, seed=len(contractions)))
        edges = _deduplicate_edges(
            _relabel(
                _relabel(edges, "node", contractions[-1]), "other", contractions[-1]
            )
        )
    labels = materialize(
        edges.coalesce(1).mapInArrow(_compute_local_components, EDGES_SCHEMA)
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "other", labels))
    return labels.withColumnRenamed("other", "component")


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge per node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return nodes, nodes[roots]


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return materialize(canonical_edges.filter("node != other").distinct())


def _get_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its contraction target, in the `other` column."""
    endpoints = edges.select(array("node", "other").alias("ends"))
    candidates = endpoints.withColumn("node", explode("ends")).withColumn(
        "other", explode("ends")
    )
    return materialize(
        candidates.groupBy("node").agg(
            min_by("other", xxhash64(lit(seed), "other")).alias("other")
        )
    )


def _relabel(edges: DataFrame, endpoint_col: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(
        col("node").alias(endpoint_col), col("other").alias("target")
    )
    return (
        lookup_join(edges, targets, [endpoint_col])
        .withColumn(endpoint_col, coalesce("target", endpoint_col))
        .select("node", "other")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = star_edges(edges["node"].to_numpy(), edges["other"].to_numpy())
        yield pa.record_batch({"node": nodes, "other": roots})
