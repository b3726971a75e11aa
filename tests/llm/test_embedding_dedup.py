import numpy as np
import pytest

from tenure.llm.binary_codes import fit_codes, learn_rotation, normalize_rows
from tenure.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import make_df, connected_components, with_conflicting_columns
from tests.tables import assert_same_rows, collect_rows


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>, label int")
    )


def rotate_vectors(unit_vectors, cosines, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def all_pairs_result(vectors, labels):
    unit_vectors = normalize_rows(vectors.astype(np.float32))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, int(adjacency[row].sum()), components[row], components[row] == row)
        for row in range(len(unit_vectors))
    ]


def make_embedding_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize("part_rows", [1024, 16])
def test_large_duplicate_and_near_duplicate_clusters_are_counted_exactly(
    spark, part_rows
):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.standard_normal((100, 32)))
    near_duplicates = rotate_vectors(base_vectors[[0] * 80], np.array(0.995), rng)
    vectors = np.vstack(
        [
            base_vectors,
            near_duplicates,
            near_duplicates[[0] * 30],
            3 * base_vectors[1:3],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    result = find_near_duplicate_vectors(
        make_embeddings(spark, make_embedding_rows(vectors, labels)),
        part_rows=part_rows,
    )
    assert_same_rows(result, all_pairs_result(vectors, labels))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((1500, 64)) + 0.7)
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors, rng.uniform(0.92, 0.94, (1500, 1)), rng),
        ]
    )
    labels = np.zeros(len(vectors), int)
    expected_links = np.array(
        [links for _, links, _, _ in all_pairs_result(vectors, labels)]
    )
    result = find_near_duplicate_vectors(
        make_embeddings(spark, make_embedding_rows(vectors, labels)),
        sample_rows=500,
        part_rows=128,
    )
    actual_links = np.array(
        [links for _, links in sorted(collect_rows(result, "vec_id", "n_links"))]
    )
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.97 * expected_links.sum() > 1000


def test_invalid_rows_have_no_matches(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    invalid_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(vectors * 2)
    ] + [(20, [1.0], None), (21, [1.0], None)]
    rows = [
        *invalid_rows,
        (None, [1.0], 1),
        (30, [1.0], 1),
        (30, [1.0], 1),
        (31, [2.0, 0.0, 0.0], 1),
        (32, [-1.0], 1),
    ]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*(row[0] for row in invalid_rows), None, 32)
    ]
    result = find_near_duplicate_vectors(make_embeddings(spark, rows))
    assert_same_rows(
        result, [*expected, (30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    )


def test_duplicate_id_does_not_link_dissimilar_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (5, [2.0, 0.0], 0),
        (5, [0.0, 1.0], 0),
        (7, [0.0, 2.0], 0),
    ]
    expected = [(1, 1, 1, True), (5, 1, 1, False), (5, 1, 5, True), (7, 1, 5, False)]
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings(spark, rows)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_vectors(make_embeddings(spark, []))) == []


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((2000, 16)) * np.geomspace(3, 0.2, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation.T @ rotation, np.eye(16))
    random_baseline = np.abs(
        points @ np.linalg.qr(rng.standard_normal((16, 16))).Q
    ).sum()
    assert np.abs(points @ rotation).sum() > random_baseline > np.abs(points).sum()
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize("key_bits, cosine", [(20, 0.93), (12, 0.3)])
def test_recall_stays_high_with_long_keys_or_low_thresholds(key_bits, cosine):
    rng = np.random.default_rng(3)
    train, holdout = normalize_rows(
        rng.standard_normal((2, 1000, 32)).reshape(-1, 32)
    ).reshape(2, 1000, 32)
    codes = fit_codes(train, key_bits, cosine, recall=0.99)
    assert (
        codes.keys(holdout)
        == codes.keys(rotate_vectors(holdout, np.array(cosine), rng))
    ).any(axis=1).mean() > 0.97
