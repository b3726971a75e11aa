"""Tests for the record relay and database sync, using fake brokers and a fake database."""

import pytest

from tenure.model.tables import TOPIC_RECORDS
from tenure.operators import relay, sync
from tenure.plans import transfers
from tenure.sources import kafka
from tenure.sources.exports import read_table
from tenure.sources.store import Store
from tests import brute_force
from tests.brute_force.rules import group_by
from tests.rows import (
    CUSTOMER_ID,
    event,
    make_topic_records,
    subscription,
    subscription_id,
)
from tests.tables import assert_same_rows, collect_rows, write_tables


@pytest.fixture(autouse=True)
def no_waiting(monkeypatch):
    monkeypatch.setattr(relay, "RETRY_DELAYS_SECONDS", (0, 0, 0))


class FlakyBroker:
    """Fake broker that fails `failures[topic]` times for each topic before accepting its records."""

    def __init__(self, failures):
        self.failures, self.received = failures, []

    def send(self, records_df, **_):
        rows = collect_rows(kafka.to_kafka_rows(records_df), "topic", "value")
        for topic in {topic for topic, _ in rows if self.failures.get(topic)}:
            self.failures[topic] -= 1
            raise OSError("broker is down")
        self.received += rows


def test_relay_is_idempotent_and_assigns_each_key_to_one_partition(
    spark, odd, store_dir
):
    for _ in range(2):
        report_df = transfers.relay_event_log(
            spark, odd.folder, store_dir=store_dir, partitions=5
        )
    assert_same_rows(report_df, brute_force.expected_rows("relay_event_log", odd))
    keyed_df = (
        Store(spark, store_dir).read(relay.ARCHIVE).filter("record_key IS NOT NULL")
    )
    assignments = set(collect_rows(keyed_df, "record_key", "kafka_partition"))
    assert len(assignments) == len(group_by(assignments, lambda row: row[0])) and {
        row[1] for row in assignments
    } == set(range(5))


def test_relay_records_failed_sends_without_blocking_other_topics(
    spark, tmp_path, store_dir, monkeypatch
):
    records = make_topic_records(
        event("renewal"), event("refund"), event("expiry", event_id="x" * 1000)
    )
    source_df = read_table(
        spark,
        write_tables(tmp_path / "broker", topic_records=records).folder,
        TOPIC_RECORDS,
    )
    broker = FlakyBroker({"sub.renewal": 3, "sub.refund": 4})
    monkeypatch.setattr(kafka, "read_topics", lambda *_, **__: source_df)
    monkeypatch.setattr(kafka, "send", broker.send)
    for _ in range(2):
        report_df = transfers.relay_event_log(
            spark,
            "unused",
            store_dir=store_dir,
            source_servers="one",
            target_servers="other",
            cuts=[],
        )
    expected_outcomes = [
        (0, "confirmed", 1),
        (1, "OSError: broker is down", None),
        (2, "too_large", None),
    ]
    assert_same_rows(
        collect_rows(report_df, "kafka_offset", "outcome", "key_seq"), expected_outcomes
    )
    assert broker.received == [("sub.renewal", records[0]["record_value"])]
    failed_sends = collect_rows(
        Store(spark, store_dir).read(relay.FAILED_SENDS), "record_value"
    )
    assert_same_rows(failed_sends, [(row["record_value"],) for row in records[1:]])


def test_sync_raises_on_lost_write(spark, tmp_path, monkeypatch):
    tables = write_tables(tmp_path, customers=[{"id": CUSTOMER_ID}])
    monkeypatch.setattr(sync.FileDatabase, "upsert", lambda *_: None)
    with pytest.raises(sync.SyncError, match=CUSTOMER_ID), Store(
        spark, seed_dir=tables.folder
    ).commit() as commit:
        sync.sync_database(commit, sync.FileDatabase(Store(spark)))
