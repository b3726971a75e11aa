"""Store-backed topics: a table of records partitioned by topic."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32

from tenure.model.tables import TOPIC_RECORDS, Table

PARTITION_COLUMNS = ("kafka_topic", "kafka_partition")

# Offsets by topic and partition, in the format that Spark's Kafka source expects.
Offsets = Mapping[str, Mapping[int | str, int]]

# All records published by jobs. `message_id` prevents a rerun from publishing duplicates.
TOPIC_LOG = Table(
    "topic_log",
    f"{TOPIC_RECORDS.ddl}, message_id string",
    key=("kafka_topic", "message_id"),
    split_by="kafka_topic",
)


def routing_key(fallback_column: str) -> Column:
    """Return the record key. Records with a null key need no ordering and are distributed by `fallback_column`."""
    return coalesce("record_key", col(fallback_column).cast("string").cast("binary"))


def assign_partition(fallback_column: str, partitions: int) -> Column:
    """Map each key to a fixed partition using CRC-32, as in librdkafka's default partitioner."""
    return (crc32(routing_key(fallback_column)) % partitions).cast("int")
