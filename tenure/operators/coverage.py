"""Continuous coverage periods, derived by chaining expiry timestamps in the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenure.model.lifecycle import CHARGE_TYPES, EXTENSION
from tenure.operators.kernels import shorten_chains
from tenure.operators.messages import with_payload
from tenure.operators.ordered import running_max, with_running
from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

_POINTERS_DDL = "id bigint, subscription_id string, parent_id bigint, ancestor_id bigint, depth bigint, rooted boolean"


def expiry_chains(audit_df: DataFrame) -> DataFrame:
    """Return the parent, root and depth of each purchase, renewal and extension.

    An event's parent is the latest earlier event of the same subscription whose expiry equals its
    `previous_expiry`. Chains are first resolved within each partition. The few events referenced
    across partitions are then resolved to their roots by pointer doubling, so the number of
    iterations is logarithmic in the number of partitions that a chain spans.
    """
    pointers_df = materialize(
        _find_parents(audit_df)
        .repartitionByRange("subscription_id", "id")
        .sortWithinPartitions("subscription_id", "id")
        .mapInArrow(shorten_chains, _POINTERS_DDL)
    )
    unresolved_df = pointers_df.filter("NOT rooted")
    if not unresolved_df.isEmpty():
        boundary_df = materialize(
            pointers_df.join(
                unresolved_df.selectExpr("ancestor_id AS id"), "id", "left_semi"
            )
        )
        while not boundary_df.filter("NOT rooted").isEmpty():
            boundary_df = materialize(_jump_pointers(boundary_df, boundary_df))
        pointers_df = _jump_pointers(pointers_df, boundary_df)
    return pointers_df.selectExpr(
        "id", "subscription_id", "parent_id", "ancestor_id AS root_id", "depth"
    )


def _find_parents(audit_df: DataFrame) -> DataFrame:
    """Find each event's parent with an as-of join that scans starts and ends together to avoid pairwise matching."""
    parsed_df = with_payload(
        audit_df.filter(col("event_type").isin(*CHARGE_TYPES, EXTENSION)),
        "expires_at",
        "previous_expiry",
        "new_expiry",
    )
    intervals_df = materialize(
        parsed_df.selectExpr(
            "id",
            "subscription_id",
            "previous_expiry",
            "coalesce(expires_at, new_expiry) AS expiry",
        )
    )
    endpoints_df = intervals_df.filter("expiry IS NOT NULL").selectExpr(
        "id",
        "subscription_id",
        "stack(2, previous_expiry, bigint(NULL), expiry, id) AS (instant, ending_id)",
    )
    matched_df = with_running(
        endpoints_df,
        ["subscription_id", "instant"],
        ["id", "ending_id"],
        parent_id=running_max("ending_id"),
    )
    return matched_df.filter("ending_id IS NULL").select(
        "id", "subscription_id", "parent_id"
    )


def _jump_pointers(pointers_df: DataFrame, ancestors_df: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its ancestor's ancestor."""
    next_hop_df = ancestors_df.selectExpr(
        "id AS ancestor_id", "struct(ancestor_id, depth, rooted) AS onward"
    )
    advanced_df = lookup_join(
        pointers_df.filter("NOT rooted"), next_hop_df, ["ancestor_id"], "inner"
    ).selectExpr(
        "id",
        "subscription_id",
        "parent_id",
        "onward.ancestor_id",
        "depth + onward.depth AS depth",
        "onward.rooted",
    )
    return pointers_df.filter("rooted").unionByName(advanced_df)
