"""Exact top-k inner-product search using a Voronoi-partitioned kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate projects all vectors onto a sphere, where a higher inner product means a shorter
distance (Bachrach et al., 2014). Queries and data are assigned to the cell of their nearest pivot.
Per-cell statistics bound the search radius of each query group, and a data row is replicated only
to the groups for which it is a candidate. Pruning depends on how clustered the data is: without
clustering, the search degrades to a blocked cross join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
)

from tenure.llm.arrays import matrix
from tenure.llm.frames import bounded_sample, is_finite
from tenure.sources.scratch import materialize

_RESULTS_SCHEMA = "query_id long, vec_id long, score long"
_MAX_GROUPS = 256
_KMEANS_ITERATIONS = 5
_SCORE_BATCH_SIZE = 2**21

# Distances are on the unit sphere, so this widens the bounds by far more than their rounding error.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SphereProjection:
    """Projects vectors of up to `width` components onto the unit sphere. Data norms must not exceed `radius`."""

    width: int
    radius: float

    def lift(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        points = matrix(vectors, self.width).astype(np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if as_queries:
            return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                points / self.radius,
                np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0)),
            ]
        )


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, **routing_options: int
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of the top `k` rows of `data` for each query.

    Both inputs have `vec_id` and `vector`, an array of integers. The score is the inner product,
    clamped to the range of a long, and ties go to the smaller id. Self-matches are excluded, and a
    query returns all other rows if there are fewer than `k`.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    vector that sorts first. Shorter vectors are zero-padded. Extra columns are ignored, and empty
    input returns no rows. `routing_options` are passed to `route_to_tasks` and never affect the result.
    """
    query_df, data_df = route_to_tasks(queries, data, k, **routing_options)
    keys = ["group", "block", "shard"]
    results = (
        query_df.groupBy(*keys)
        .cogroup(data_df.groupBy(*keys))
        .applyInArrow(partial(_compute_shard_top_k, k), _RESULTS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def route_to_tasks(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 1024,
    sample_rows: int = 10_000,
    queries_per_task: int = 8192,
    rows_per_task: int = 32_768,
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and data to tasks, each identified by a `group`, a query `block` and a data `shard`.

    Pivots are fitted on at most `sample_rows` rows. A skewed cell only adds blocks or shards, so a
    task never holds much more than `queries_per_task` queries and `rows_per_task` rows.
    """
    spark = data.sparkSession
    queries = _clean_vectors(queries)
    data = materialize(_clean_vectors(data))
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    num_rows, width, radius = data.agg(
        F.count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    sphere = SphereProjection(width or 1, radius or 1.0)
    sample = sphere.lift(
        bounded_sample(data, "vec_id", sample_rows, num_rows).toArrow()["vector"],
        as_queries=False,
    )
    pivots = _fit_pivots(sample, min(max_pivots, math.isqrt(num_rows)))

    queries = _assign_cells(
        queries.withColumn("vector", F.slice("vector", 1, sphere.width)),
        sphere,
        pivots,
        True,
    )
    data = _assign_cells(data, sphere, pivots, False)
    query_counts, query_radii = _compute_cell_stats(queries, len(pivots))
    data_counts, data_radii = _compute_cell_stats(data, len(pivots))
    pivot_distances = _distances(pivots, pivots)
    # Use k + 1 because a query's own row may be among its nearest neighbors.
    search_radii = (
        2 * query_radii + _enclosing_radii(data, pivot_distances, k + 1) + _TOLERANCE
    )

    groups = _group_cells(query_counts, pivot_distances, queries_per_task)
    min_shards = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / max(len(groups), 1)
    )
    query_plan, data_plan = [], []
    for group, query_cells in enumerate(groups):
        min_distances = (
            pivot_distances[query_cells] - search_radii[query_cells, None]
        ).min(axis=0)
        data_cells = np.flatnonzero((data_counts > 0) & (data_radii >= min_distances))
        num_blocks = math.ceil(query_counts[query_cells].sum() / queries_per_task)
        num_shards = max(
            math.ceil(data_counts[data_cells].sum() / rows_per_task),
            math.ceil(min_shards / num_blocks),
        )
        query_plan += [
            (cell, group, num_blocks, num_shards, 0.0) for cell in query_cells
        ]
        data_plan += [
            (cell, group, num_blocks, num_shards, float(min_distances[cell]))
            for cell in data_cells.tolist()
        ]
    return _replicate_to_tasks(
        queries, query_plan, "block", "shard"
    ), _replicate_to_tasks(data, data_plan, "shard", "block")


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    df = df.filter(col("vec_id").isNotNull() & is_finite("vector"))
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations, using farthest-point initialization to keep cells compact.

    If the sample is empty, the origin is the only pivot.
    """
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    seeds = []
    min_distances = np.full(len(sample), np.inf)
    for _ in range(num_pivots):
        seeds.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[seeds[-1]], axis=1)
        )
    pivots = sample[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        cells = _distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(
    df: DataFrame, sphere: SphereProjection, pivots: np.ndarray, as_queries: bool
) -> DataFrame:
    """Add each row's `cell` and its `distance` from that cell's pivot."""

    @arrow_udf("cell int, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _distances(sphere.lift(vectors, as_queries), pivots)
        nearest = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(nearest, ["cell", "distance"])

    return materialize(
        df.withColumn("place", find_nearest_pivot("vector")).select(
            "vec_id", "vector", "place.*"
        )
    )


def _compute_cell_stats(df: DataFrame, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance from its pivot)."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _enclosing_radii(
    data: DataFrame, pivot_distances: np.ndarray, min_rows: int
) -> np.ndarray:
    """Return a radius per pivot guaranteed to contain `min_rows` rows, using the rows nearest each cell's pivot."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        data.select("cell", "distance", rank.alias("place"))
        .filter(col("place") <= min_rows)
        .toArrow()
    )
    if nearest.num_rows < min_rows:
        return np.full(len(pivot_distances), np.inf)
    upper_bounds = (
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy()
    )
    return np.partition(upper_bounds, min_rows - 1, axis=1)[:, min_rows - 1]


def _group_cells(
    query_counts: np.ndarray, pivot_distances: np.ndarray, queries_per_task: int
) -> list[list[int]]:
    """Group neighboring cells, which share most candidate rows, into groups of about one task's worth of queries."""
    target_size = max(queries_per_task, 2 * query_counts.sum() / _MAX_GROUPS)
    unassigned = np.flatnonzero(query_counts)
    groups = []
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(pivot_distances[unassigned[-1], unassigned], kind="stable")
        ]
        num_cells = max(
            1,
            np.searchsorted(
                np.cumsum(query_counts[unassigned]), target_size, side="right"
            ),
        )
        groups.append(unassigned[:num_cells].tolist())
        unassigned = unassigned[num_cells:]
    return groups


def _replicate_to_tasks(
    df: DataFrame, plan: list[tuple], hash_col: str, replicate_col: str
) -> DataFrame:
    """In each group that needs a row, hash it to one `hash_col` value and copy it to every `replicate_col` value.

    The plan is broadcast because it has at most one row per pivot and group (a few megabytes).
    """
    plan = df.sparkSession.createDataFrame(
        plan, "cell int, group int, blocks int, shards int, min_distance double"
    )
    candidates = df.join(broadcast(plan), "cell").filter("distance >= min_distance")
    return candidates.select(
        "group",
        pmod(F.hash("vec_id"), col(f"{hash_col}s")).alias(hash_col),
        explode(sequence(lit(0), col(f"{replicate_col}s") - 1)).alias(replicate_col),
        "vec_id",
        "vector",
    )


def _compute_shard_top_k(k: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    """Return the top `k` rows of a data shard for each query in a block."""
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and data.num_rows:
        data = data.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        query_matrix, data_matrix = _to_exact_matrices(
            queries["vector"], data["vector"]
        )
        batch_size = max(1, _SCORE_BATCH_SIZE // len(data_ids))
        for i in range(0, len(query_ids), batch_size):
            batch_ids = query_ids[i : i + batch_size]
            scores = query_matrix[i : i + batch_size] @ data_matrix.T
            scores[batch_ids[:, None] == data_ids] = -np.inf
            for _ in range(min(k, len(data_ids))):
                top_indices = np.arange(len(batch_ids)), scores.argmax(axis=1)
                has_match = scores[top_indices] > -np.inf
                clamped_scores = np.clip(
                    scores[top_indices][has_match], -(2**63), 2**63 - 1
                ).astype(np.int64)
                results.append(
                    np.stack(
                        [
                            batch_ids[has_match],
                            data_ids[top_indices[1][has_match]],
                            clamped_scores,
                        ]
                    )
                )
                scores[top_indices] = -np.inf
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_exact_matrices(
    queries: pa.ChunkedArray, data: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Build matrices whose product is exact: float64 if all sums stay below 2^53, otherwise Python integers."""
    width = max(
        np.asarray(vectors.combine_chunks().value_lengths()).max()
        for vectors in (queries, data)
    )
    query_matrix = matrix(queries, width)
    data_matrix = matrix(data, width)
    max_sum = width * math.prod(
        np.abs(m.astype(np.float64)).max(initial=0) for m in (query_matrix, data_matrix)
    )
    exact_dtype = np.float64 if max_sum < 2**53 else object
    return query_matrix.astype(exact_dtype), data_matrix.astype(exact_dtype)
