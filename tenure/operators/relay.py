"""Relay records between brokers, from a broker to an archive, and from the store's topics to a broker.

Offsets are committed only after a range has been delivered or recorded as failed, so delivery to a
broker is at-least-once: a crash may resend records, which consumers deduplicate by idempotency key.
The archive is written in the same commit as the offsets, so it receives each record exactly once.
"""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2

from tenure.functions.business import first_failed_check
from tenure.functions.literals import list_sql, map_values
from tenure.model.events import ALL_TOPICS, PARTITIONS_PER_TOPIC
from tenure.model.tables import KAFKA_POSITION_COLUMNS, TOPIC_RECORDS, Table
from tenure.operators.event_log import between_offsets, offsets_after, filter_topics
from tenure.operators.ordered import row_number, with_running
from tenure.operators.publishing import append_records, error_summary, report_failure
from tenure.sources.exports import deduplicate_feed
from tenure.sources.scratch import materialize
from tenure.sources.store import Commit, Snapshot, Store
from tenure.sources.topics import TOPIC_LOG, Offsets

Sender = Callable[[DataFrame], None]

ARCHIVE = Table(
    "archived_log",
    f"{TOPIC_RECORDS.ddl}, source_partition int, source_offset bigint, run_no int",
    key=("kafka_topic", "source_partition", "source_offset"),
    split_by="kafka_topic",
)

# Both tables are keyed by source topic, partition and offset. Receipts avoid reading back from the broker.
FAILED_SENDS = Table(
    "failed_sends",
    f"{TOPIC_RECORDS.ddl}, run_no int, error string",
    key=KAFKA_POSITION_COLUMNS,
)
RECEIPTS = Table(
    "send_receipts",
    "kafka_topic string, kafka_partition int, kafka_offset bigint, run_no int, record_key binary, value_sha256 string",
    key=KAFKA_POSITION_COLUMNS,
)

CONFIRMED = "confirmed"
MAX_RECORD_BYTES = 1000
RETRY_DELAYS_SECONDS = (1, 2, 4)

_LAST_RUN = "relay run"
_POSITION = "relay position:"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """A relay target's limits and `send` function. If `send` is None, the target is the store's archive."""

    send: Sender | None = None
    partitions: int = PARTITIONS_PER_TOPIC
    max_record_bytes: int = MAX_RECORD_BYTES
    topics: Sequence[str] = ALL_TOPICS


def relay_position(snapshot: Snapshot) -> Offsets:
    """Return the starting offsets for the next run."""
    offsets = defaultdict(dict)
    for progress_key, offset in snapshot.manifest.progress.items():
        if progress_key.startswith(_POSITION):
            partition, topic = progress_key.removeprefix(_POSITION).split(":", 1)
            offsets[topic][int(partition)] = offset
    return dict(offsets)


def relay_range(
    commit: Commit, source: DataFrame, end: Offsets, target: Target
) -> None:
    """Relay source records from the committed offsets up to `end` in one run, with their bytes unchanged.

    Records that are rejected or fail to send are written to FAILED_SENDS without blocking the others.
    """
    run_no = max(commit.progress(_LAST_RUN), 0) + 1
    size_sql = "coalesce(length(record_key), 0) + coalesce(length(record_value), 0)"
    checks = {
        "unknown_topic": f"kafka_topic IN ({list_sql(target.topics)})",
        "too_large": f"{size_sql} <= {target.max_record_bytes:d}",
    }
    records = deduplicate_feed(
        between_offsets(source, relay_position(commit), end), TOPIC_RECORDS
    )
    records = materialize(
        records.withColumns(
            {"run_no": lit(run_no), "error": first_failed_check(checks)}
        )
    )
    accepted = records.filter("error IS NULL")

    if target.send is None:
        source_columns = {
            "source_partition": "kafka_partition",
            "source_offset": "kafka_offset",
            "message_id": "kafka_offset",
        }
        messages = accepted.withColumns(
            {name: col(column) for name, column in source_columns.items()}
        )
        append_records(
            commit,
            messages,
            ["source_partition", "source_offset"],
            ARCHIVE,
            target.partitions,
        )
    else:
        error = coalesce(
            "error", map_values("kafka_topic", _send_by_topic(accepted, target.send))
        )
        records = records.withColumns(
            {"error": error, "value_sha256": sha2("record_value", 256)}
        )
        commit.append(RECEIPTS, records.filter("error IS NULL"))
    commit.append(FAILED_SENDS, records.filter("error IS NOT NULL"))

    commit.note_progress(_LAST_RUN, run_no)
    for topic, offsets in offsets_after(records).items():
        for partition, offset in offsets.items():
            commit.note_progress(f"{_POSITION}{partition}:{topic}", offset)


def relay_report(snapshot: Snapshot) -> DataFrame:
    """Return each relayed record's outcome, checksum and per-key sequence number in the target."""
    checksum_sql = "sha2(record_value, 256) AS value_sha256"
    archived = snapshot.read(ARCHIVE).selectExpr(
        "kafka_topic",
        "source_partition AS kafka_partition",
        "source_offset AS kafka_offset",
        "kafka_offset AS target_offset",
        "run_no",
        "record_key",
        checksum_sql,
    )
    confirmed = archived.unionByName(snapshot.read(RECEIPTS), allowMissingColumns=True)
    order = ["target_offset", "run_no", "kafka_partition", "kafka_offset"]
    sequenced = with_running(
        confirmed, ["kafka_topic", "record_key"], order, place=row_number()
    ).selectExpr(
        *KAFKA_POSITION_COLUMNS,
        "run_no",
        f"'{CONFIRMED}' AS outcome",
        "value_sha256",
        "IF(record_key IS NULL, NULL, place) AS key_seq",
    )
    failed = snapshot.read(FAILED_SENDS).selectExpr(
        *KAFKA_POSITION_COLUMNS, "run_no", "error AS outcome", checksum_sql
    )
    return sequenced.unionByName(failed, allowMissingColumns=True)


def relay_published(store: Store, send: Sender, name: str = "kafka") -> int:
    """Send published records not yet delivered to the broker `name`, and return the record count.

    On failure, the messages are recorded as undelivered and remain pending, and `DeliveryError` is raised.
    """
    progress_key = f"relay:{name}"
    with store.commit() as commit:
        pending = commit.read(TOPIC_LOG).filter(
            f"kafka_offset > {commit.progress(progress_key)}"
        )
        record_count, last_offset = pending.selectExpr(
            "count(*)", "max(kafka_offset)"
        ).first()
        if record_count:
            if error := _try_sending(pending, send, RETRY_DELAYS_SECONDS):
                raise report_failure(store, pending, error) from error
            commit.note_progress(progress_key, last_offset)
    logger.info("Relayed %d records to %s", record_count, name)
    return record_count


def _send_by_topic(records: DataFrame, send: Sender) -> dict[str, str]:
    """Send each topic separately so that a failing topic cannot block the rest. Return the errors by topic."""
    topics = sorted(
        topic for (topic,) in records.select("kafka_topic").distinct().collect()
    )
    errors = {
        topic: _try_sending(filter_topics(records, [topic]), send, RETRY_DELAYS_SECONDS)
        for topic in topics
    }
    return {topic: error_summary(error) for topic, error in errors.items() if error}


def _try_sending(
    records: DataFrame, send: Sender, retry_delays: Sequence[float]
) -> Exception | None:
    """Send records, retrying after each delay. Return the last error if every attempt fails."""
    try:
        send(records)
    except Exception as error:
        logger.warning(
            "A send failed, with %d retries left: %s",
            len(retry_delays),
            error_summary(error),
        )
        if not retry_delays:
            return error
        time.sleep(retry_delays[0])
        return _try_sending(records, send, retry_delays[1:])
    return None
