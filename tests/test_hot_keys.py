"""Tests that skew handling spreads hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lead, lit, row_number, struct, xxhash64

from tenure.operators import ordered
from tenure.operators.skew import (
    SLICE,
    hot_key_predicate,
    lookup_join,
    with_range_slices,
)
from tenure.plans.catalog import jobs
from tenure.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import rules
from tests.tables import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("hot_keys")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows have the key 'hot', a quarter a null key, and the rest two rows per key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id div 8) END AS key"
    value_expr = "IF(id % 7 = 0 OR id BETWEEN 90 AND 310, NULL, id * 37 % 101) AS value"
    return materialize(spark.range(400).selectExpr("id", key_expr, value_expr))


def test_hot_key_predicate_matches_only_frequent_keys(skewed):
    is_hot = hot_key_predicate(skewed, ["key"])
    assert set(collect_rows(skewed.filter(is_hot), "key")) == {("hot",), (None,)}
    assert hot_key_predicate(skewed, ["id"]) is None


def test_lookup_join_matches_computed_and_materialized_struct_keys(skewed):
    keyed_df = skewed.select(
        "id", struct(xxhash64("key").alias("never_null")).alias("key")
    )
    assert (
        lookup_join(
            keyed_df, materialize(keyed_df.groupBy("key").count()), ["key"], "inner"
        ).count()
        == 400
    )


def test_range_slices_are_balanced_and_ordered(skewed):
    sliced_rows = sorted(
        collect_rows(
            with_range_slices(skewed.filter("key = 'hot'"), ["key", "id"]), "id", SLICE
        )
    )
    slice_ids = [slice_id for _, slice_id in sliced_rows]
    assert slice_ids == sorted(slice_ids)
    assert (
        max(slice_ids.count(slice_id) for slice_id in set(slice_ids))
        < len(slice_ids) / 3
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_matches_standard_join(skewed, how):
    lookup_df = skewed.filter("id < 200").groupBy("key").count()
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "with_running", [ordered.with_running, ordered.with_running_in_slices]
)
def test_running_columns_match_window_functions(skewed, with_running):
    actual_df = with_running(
        skewed,
        ["key"],
        ["id"],
        number=ordered.row_number(),
        total=ordered.running_sum("value"),
        peak=ordered.running_max("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        peak_before=ordered.preceding_max("value"),
    )
    exprs = [
        row_number(),
        F.sum(coalesce("value", lit(0))),
        F.max("value"),
        lag("value"),
        lead("value"),
    ]
    window = Window.partitionBy("key").orderBy("id")
    preceding_max = F.max("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        actual_df,
        skewed.select("*", *(expr.over(window) for expr in exprs), preceding_max),
    )


def test_serial_ids_continue_without_gaps(skewed):
    numbered_df = ordered.with_serial_ids(
        skewed.selectExpr("-id AS rank"), ["rank"], highest=999
    )
    assert_same_rows(numbered_df, [(rank, 1399 + rank) for rank in range(-399, 1)])


def _generate_histories(rng: random.Random):
    """Yield long event histories that create different dependencies between replay slices."""
    yield "mixed", None, [
        (rng.choice(rules.TYPES), rng.randrange(150)) for _ in range(240)
    ]
    # Each slice's result depends entirely on its initial status, which cannot be inferred from its own events.
    alternating_events = [
        (("expiry", "renewal")[index % 2], index) for index in range(240)
    ]
    yield "stays cancelled", "active", [("cancellation", -1), *alternating_events]
    # The same idempotency key is rejected across many slices before it is finally applied.
    yield "one key", "suspended", [
        *[("renewal", 0)] * 170,
        ("extension", 1),
        *[("renewal", 0)] * 70,
    ]


@pytest.mark.parametrize(
    "name",
    [
        "audit_search",
        "check_audit_chain",
        "check_foreign_keys",
        "dunning_recovery",
        "expiry_chains",
        "intake_trail",
        "key_collisions",
        "late_arrivals",
        "latency_sla",
        "protection_periods",
        "reconcile_event_log",
        "reconcile_refunds",
        "relay_event_log",
        "subscription_history",
        "subscription_summary",
    ],
)
def test_jobs_match_reference_with_hot_keys(spark, odd, name):
    assert_same_rows(
        jobs()[name](spark, odd.folder), brute_force.expected_rows(name, odd)
    )
