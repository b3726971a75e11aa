import numpy as np
import pytest

from tenure.llm.voronoi import route_to_tasks, top_inner_products
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.tables import assert_same_rows, collect_rows

SMALL_TASKS = {"queries_per_task": 8, "rows_per_task": 60}


def make_vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, list(rows), "vec_id long, vector array<long>")
    )


def brute_force(queries, data, k):
    for query_id, query in queries:
        candidates = [(vec_id, vector) for vec_id, vector in data if vec_id != query_id]
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        )


def clusters(random):
    centroids = 250 * np.vstack([np.eye(6), -np.eye(6)])
    return (
        centroids[random.integers(12, size=600)] + random.normal(0, 6, (600, 6))
    ).astype(int)


def ties(random):
    """Generate vectors with many tied scores, including zero vectors. A third of the rows are identical."""
    return np.vstack([random.integers(-1, 2, (400, 3)), np.ones((200, 3), int)])


def uneven_lengths(random):
    return (random.standard_normal((600, 8)) * random.lognormal(3, 1, (600, 1))).astype(
        int
    )


@pytest.mark.parametrize("make", [clusters, ties, uneven_lengths])
def test_top_k_matches_brute_force(spark, make):
    data = list(enumerate(make(np.random.default_rng(0)).tolist()))
    result_df = top_inner_products(
        make_vectors(spark, data[::7]), make_vectors(spark, data), 5, **SMALL_TASKS
    )
    assert_same_rows(result_df, brute_force(data[::7], data, 5))


def test_routing_limits_replication_and_task_size_for_clustered_data(spark):
    data = list(enumerate(clusters(np.random.default_rng(0)).tolist()))
    queries_df, candidates_df = route_to_tasks(
        make_vectors(spark, data[::7]), make_vectors(spark, data), 5, **SMALL_TASKS
    )
    num_blocks = len(set(collect_rows(queries_df, "group", "block")))
    task_sizes = [
        size
        for (size,) in collect_rows(
            candidates_df.groupBy("group", "block", "shard").count(), "count"
        )
    ]
    assert (
        num_blocks > 8
        and sum(task_sizes) < num_blocks * len(data) / 4
        and max(task_sizes) < 90
    )


def test_handles_nulls_duplicates_and_ragged_vectors(spark):
    valid_rows = [(1, [2**31 + 1, 1]), (2, [2**31 + 3]), (3, []), (4, [0, 0, -7])]
    vectors_df = make_vectors(
        spark, [*valid_rows, valid_rows[0], (5, None), (6, [1, None]), (None, [1])]
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        brute_force(valid_rows, valid_rows, 5),
    )


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_by_id_is_independent_of_row_order(spark, step):
    deduplicated_rows = [(1, [1, 9]), (2, [3, 1])]
    vectors_df = make_vectors(spark, [*deduplicated_rows, (1, [2, 0])][::step])
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        brute_force(deduplicated_rows, deduplicated_rows, 5),
    )


def test_scores_are_clamped_to_long_range(spark):
    vectors_df = make_vectors(spark, [(1, [-(2**63)]), (2, [2**63 - 1]), (3, [-5])])
    assert_same_rows(
        top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 5),
        [(1, 1, 3, 2**63 - 1), (1, 2, 2, -(2**63))],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors(spark, [])
    assert (
        collect_rows(top_inner_products(empty_df, vectors_df, 5))
        == collect_rows(top_inner_products(vectors_df, empty_df, 5))
        == []
    )
