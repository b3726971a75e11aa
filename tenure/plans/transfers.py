"""Jobs that replicate the warehouse and the event log to external systems or file-based substitutes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenure.functions.utc import TimestampLike
from tenure.model.events import ALL_TOPICS, PARTITIONS_PER_TOPIC
from tenure.model.tables import LEDGER, SUBSCRIPTIONS, TOPIC_RECORDS, AUDIT_TRAIL
from tenure.operators import consumer, relay, sync
from tenure.operators.event_log import offsets_at
from tenure.sources import kafka
from tenure.sources.exports import read_table
from tenure.sources.postgres import PostgresDatabase
from tenure.sources.store import Store


def sync_database(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    database: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert new and changed warehouse rows into the database, quarantining rows that violate its constraints.

    `database` is a JDBC URL, or the directory of a file-backed database seeded with the exported tables.
    A new warehouse is backfilled from the raw event log first.
    """
    store = Store(spark, store_dir, data_dir)
    if store.snapshot().manifest.version == 0:
        with store.commit(consumer.LOG_CONSUMER) as commit:
            consumer.rebuild_from_log(
                commit, read_table(spark, data_dir, TOPIC_RECORDS)
            )
    if database and database.startswith("jdbc:"):
        target = PostgresDatabase(spark, database, properties or {})
    else:
        target = sync.FileDatabase(
            Store(spark, database or f"{store.root}/database", data_dir)
        )
    with store.commit() as commit:
        sync.sync_database(commit, target)
    return store.read(sync.SYNC_REPORT).filter(
        col("table_name").isin(SUBSCRIPTIONS.name, LEDGER.name, AUDIT_TRAIL.name)
    )


def relay_event_log(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    source_servers: str | None = None,
    source_topics: Sequence[str] = ALL_TOPICS,
    source_partitions: int = PARTITIONS_PER_TOPIC,
    target_servers: str | None = None,
    partitions: int = PARTITIONS_PER_TOPIC,
    max_record_bytes: int = relay.MAX_RECORD_BYTES,
    cuts: Sequence[TimestampLike] = ("2025-02-15",),
) -> DataFrame:
    """Replicate all topics to a broker or an archive, preserving per-key ordering and recording failed sends.

    Runs one batch per cutoff in `cuts` plus a final batch, each resuming from the offsets saved in the store.
    If no servers are given, the source defaults to the raw event log and the target to the store's archive.
    """
    store = Store(spark, store_dir, data_dir)
    send = (
        partial(kafka.send, servers=target_servers, partitions=partitions)
        if target_servers
        else None
    )
    target = relay.Target(send, partitions, max_record_bytes)
    for cutoff in (*cuts, None):
        with store.commit() as commit:
            if source_servers:
                start_offsets = relay.relay_position(commit)
                source = kafka.read_topics(
                    spark,
                    source_servers,
                    source_topics,
                    start_offsets,
                    partitions=source_partitions,
                )
            else:
                source = read_table(spark, data_dir, TOPIC_RECORDS)
            relay.relay_range(
                commit,
                source,
                {} if cutoff is None else offsets_at(source, cutoff),
                target,
            )
    return relay.relay_report(store.snapshot())
