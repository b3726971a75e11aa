"""Kafka source and sink. Requires the spark-sql-kafka-0-10 package on the cluster."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenure.model.events import EVENT_TOPICS, PARTITIONS_PER_TOPIC
from tenure.model.tables import KAFKA_POSITION_COLUMNS
from tenure.sources.topics import Offsets, assign_partition, routing_key

# Durable, lightly batched and compressed sends.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "lz4",
}

# Sentinel values that Spark's Kafka source uses for a partition's earliest and latest offsets.
_EARLIEST = -2
_LATEST = -1


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return df.selectExpr(
        "key AS record_key",
        "value AS record_value",
        "topic AS kafka_topic",
        "`partition` AS kafka_partition",
        "`offset` AS kafka_offset",
        "`timestamp` AS arrived_at",
    )


def to_kafka_rows(
    records: DataFrame, partitions: int = PARTITIONS_PER_TOPIC
) -> DataFrame:
    """Convert topic records to Spark's Kafka sink schema. `partitions` is the partition count per topic.

    Kafka preserves order per producer, and ordering only matters within a key. Records are therefore
    repartitioned by key across all tasks, even if the topic has few partitions.
    """
    sorted_df = records.repartition(
        "kafka_topic", routing_key("kafka_offset")
    ).sortWithinPartitions(*KAFKA_POSITION_COLUMNS)
    return sorted_df.select(
        "record_key",
        "record_value",
        "kafka_topic",
        assign_partition("kafka_offset", partitions),
    ).toDF("key", "value", "topic", "partition")


def read_topics(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str] = EVENT_TOPICS,
    start: Offsets | None = None,
    end: Offsets | None = None,
    partitions: int = PARTITIONS_PER_TOPIC,
) -> DataFrame:
    """Batch-read `topics` from the `start` offsets up to the `end` offsets.

    For each of a topic's `partitions`, a missing start offset defaults to earliest and a missing end to latest.
    """

    def build_offsets_json(offsets: Offsets, default_offset: int) -> str:
        explicit = {
            topic: {
                int(partition): offset
                for partition, offset in offsets.get(topic, {}).items()
            }
            for topic in topics
        }
        return json.dumps(
            {
                topic: dict.fromkeys(range(partitions), default_offset)
                | explicit[topic]
                for topic in topics
            }
        )

    options = {
        "startingOffsets": (
            build_offsets_json(start, _EARLIEST) if start else "earliest"
        ),
        "endingOffsets": build_offsets_json(end, _LATEST) if end else "latest",
        "minPartitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }
    return from_kafka_rows(
        spark.read.load(
            format="kafka", **_subscription_options(servers, topics), **options
        )
    )


def stream_topics(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str] = EVENT_TOPICS,
    batch_records: int = 1_000_000,
) -> DataFrame:
    """Read `topics` as a stream. Offsets are tracked in the checkpoint instead of a consumer group."""
    options = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(batch_records),
    }
    return from_kafka_rows(
        spark.readStream.load(
            format="kafka", **_subscription_options(servers, topics), **options
        )
    )


def send(
    records: DataFrame, servers: str, partitions: int = PARTITIONS_PER_TOPIC
) -> None:
    kafka_df = to_kafka_rows(records, partitions)
    kafka_df.write.save(
        format="kafka", **{"kafka.bootstrap.servers": servers}, **PRODUCER_OPTIONS
    )


def _subscription_options(servers: str, topics: Sequence[str]) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics)}
