import math
import random
from collections import Counter, defaultdict

import pytest

from tenure.llm.mixing import apply_mix, plan_mix
from tenure.session import session_settings
from tests.llm.corpus import make_documents, runs_python
from tests.tables import assert_same_rows, collect_rows

PLAN_COLUMNS = ("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def allocate_by_weight(sizes, weights, budget):
    """Allocate the budget by weight, capping each source at three times its size and redistributing the excess."""
    targets = {
        source: budget * weights[source] / sum(weights.values()) for source in weights
    }
    capped = {
        source: 3.0 * sizes[source]
        for source in weights
        if targets[source] > 3 * sizes[source]
    }
    if not capped:
        return targets
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | allocate_by_weight(
        sizes, remaining_weights, budget - sum(capped.values())
    )


def make_skewed_corpus():
    rng = random.Random(0)
    counts = {"Z": 4, "a": 600, "b": 200, "src10": 90, "src2": 150, "é": 100, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w w \n" * rng.randint(0, 60), source)
        for doc_id, source in enumerate(sources)
    ], list(counts)


def test_source_totals_are_within_one_document_of_targets(spark):
    rows, sources = make_skewed_corpus()
    sizes = {
        source: sum(
            text.count("\n") for _, text, doc_source in rows if doc_source == source
        )
        for source in sources
    }
    targets = allocate_by_weight(
        sizes, dict(zip(sources, [5, 2, 1] * 3)), sum(sizes.values())
    )
    assert sum(targets[source] == 3 * sizes[source] for source in sources) >= 2

    plan = plan_mix(make_documents(spark, rows), (5, 2, 1))
    assert not runs_python(plan)
    plan_rows = collect_rows(plan, *PLAN_COLUMNS)
    sampled_words = defaultdict(int)
    expected = [
        (doc_id, source, text.count("\n"), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:5] for row in plan_rows], expected)
    for _, source, size, source_size, target, copies, num_words in plan_rows:
        assert (
            copies
            in (math.floor(target / source_size), math.ceil(target / source_size))
            and num_words == copies * size
        )
        sampled_words[source] += num_words
    assert all(abs(sampled_words[source] - targets[source]) <= 60 for source in sources)

    shuffle_conf = {
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, shuffle_conf):
        assert_same_rows(
            collect_rows(
                plan_mix(make_documents(spark, rows[::-1]), (5, 2, 1)), *PLAN_COLUMNS
            ),
            plan_rows,
        )
    assert set(
        collect_rows(
            plan_mix(make_documents(spark, rows), (5, 2, 1), seed=1), *PLAN_COLUMNS
        )
    ) != set(plan_rows)


def test_edge_case_rows_follow_plan_and_preserve_columns(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, "c", None), (2, None, None)]
    rows += [(3, "", "empty"), (4, "x " * 99, "not named")]
    docs = make_documents(spark, rows)
    plan = plan_mix(docs, {None: 1, "empty": 1})
    expected = [
        *[(1, 2, 15.0, 3)] * 2,
        (None, 1, 15.0, 3),
        (2, 0, 15.0, 3),
        (3, 0, 0.0, 0),
        (4, 99, 0.0, 0),
    ]
    assert_same_rows(collect_rows(plan, "doc_id", "size", "target", "copies"), expected)
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns and not runs_python(mixed)
    assert_same_rows(
        collect_rows(mixed, "doc_id", "text", "source", "copies"),
        [(*row, "clash") for row in rows[:4] * 3],
    )


@pytest.mark.usefixtures("hot_keys")
def test_sources_with_duplicate_rows_or_null_ids_meet_targets(spark):
    rows = [(1, "one text", "repeated")] * 100 + [
        (None, f"text {i}", "unnamed") for i in range(100)
    ]
    docs = make_documents(spark, rows)
    plan = plan_mix(docs, {"repeated": 3, "unnamed": 1})
    assert collect_rows(plan, "size") == [(2,)] * 200
    assert Counter(collect_rows(apply_mix(docs, plan), "source")) == {
        ("repeated",): 150,
        ("unnamed",): 50,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            apply_mix(
                make_documents(spark, []),
                plan_mix(make_documents(spark, []), (5, 2, 1)),
            )
        )
        == []
    )
