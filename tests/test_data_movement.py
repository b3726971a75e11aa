"""Tests that the code paths that reduce data movement for large inputs produce the same results."""

import json
import random
import re

import pytest
from tenure.plans import transfers
from tenure.session import session_settings
from tenure.sources.exports import read_table
from tests import brute_force
from tests.rows import (
    CUSTOMER_ID,
    event,
    make_topic_records,
    subscription,
    subscription_id,
)
from tests.tables import assert_same_rows, at


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr("tenure.operators.skew._PLAINLY_SMALL_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def make_audit_row(row_id, day, **overrides):
    """Build an audit row whose synthetic notes are 20 kB of random hex digits, to defeat shuffle compression."""
    notes = random.Random(row_id).randbytes(10_000).hex()
    row = {
        "id": row_id,
        "subscription_id": subscription_id(1),
        "customer_id": CUSTOMER_ID,
        "notes": notes,
    }
    return row | {"created_at": at(day)} | overrides


def test_large_input_sync_matches_reference(spark, odd):
    assert_same_rows(
        transfers.sync_database(spark, odd.folder),
        brute_force.expected_rows("sync_database", odd),
    )


def count_broadcast_rows(event_log_path):
    """Return the number of rows broadcast through the driver, according to the Spark event log."""
    entries = list(map(json.loads, event_log_path.read_text().splitlines()))
    nodes, accumulator_ids = [
        entry["sparkPlanInfo"] for entry in entries if "sparkPlanInfo" in entry
    ], set()
    for node in nodes:
        nodes += node["children"]
        if node["nodeName"] == "BroadcastExchange":
            accumulator_ids |= {
                m["accumulatorId"]
                for m in node["metrics"]
                if m["name"] == "number of output rows"
            }
    accumulator_values = dict(
        update for entry in entries for update in entry.get("accumUpdates", [])
    )
    return sum(
        accumulator_values.get(accumulator_id, 0) for accumulator_id in accumulator_ids
    )
