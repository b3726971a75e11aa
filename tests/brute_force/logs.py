"""Reference implementations of the jobs that read the service logs."""

from bisect import bisect_right
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from math import ceil
from types import SimpleNamespace

from tests.brute_force import rules
from tests.brute_force.rules import (
    TOPIC_TYPES,
    bigint,
    coordinates,
    group_by,
    integer,
    pick,
    text,
)
from tests.tables import at

_RECEIVED = "kafka message received"
_OUTCOMES_BY_MESSAGE = {
    "kafka message processed": "processed",
    "kafka message failed": "failed",
    "duplicate event skipped": "skipped",
    "routing message to DLQ": "dead_letter",
}
_FIELD_PARSERS = {
    "ts": rules.time,
    **dict.fromkeys(
        ("level", "service", "logger", "msg", "exc_info", "kafka_topic"), text
    ),
    "kafka_partition": integer,
    "kafka_offset": bigint,
    **dict.fromkeys(("event_type", "event_id", "subscription_id"), text),
    "duration_ms": lambda value: (
        None if rules.number(value) is None else float(rules.number(value))
    ),
    "success": rules.flag,
    **dict.fromkeys(("source_topic", "dlq_topic", "dlq_reason"), text),
    "retry_count": integer,
    "topic": text,
    "partition": integer,
    "offset": bigint,
    "error": text,
}


def _parse_log_lines(tables):
    for row in tables.service_logs:
        fields = rules.parse_object(row.log_line)
        values = {
            name: parse((fields or {}).get(name))
            for name, parse in _FIELD_PARSERS.items()
        }
        yield SimpleNamespace(
            line_id=row.line_id,
            fields=fields,
            fate=_OUTCOMES_BY_MESSAGE.get(values["msg"]),
            **values,
        )


def _timed_consumer_lines(tables):
    lines = (
        line
        for line in _parse_log_lines(tables)
        if line.service == "consumer" and line.ts
    )
    return sorted(lines, key=lambda line: (line.ts, line.line_id))


def _receipts(tables):
    return [
        line
        for line in _parse_log_lines(tables)
        if line.service == "consumer" and line.msg == _RECEIVED
    ]


def scan_service_logs(tables):
    for line in _parse_log_lines(tables):
        extra_fields = (
            None
            if line.fields is None
            else sorted(set(line.fields) - set(_FIELD_PARSERS))
        )
        yield line.line_id, line.fields is None, *pick(
            line, " ".join(_FIELD_PARSERS)
        ), extra_fields


def intake_trail(tables):
    delivery_counts = Counter()
    for line in sorted(
        _receipts(tables),
        key=lambda line: (line.ts is None, line.ts or 0, line.line_id),
    ):
        delivery_counts[coordinates(line)] += 1
        delivery_no = (
            None if None in coordinates(line) else delivery_counts[coordinates(line)]
        )
        yield line.line_id, line.ts, *coordinates(
            line
        ), line.event_type, line.event_id, delivery_no


def latency_sla(tables):
    timed_lines = (
        line
        for line in _parse_log_lines(tables)
        if line.fate in ("processed", "failed") and line.duration_ms is not None
    )
    for key, lines in group_by(
        timed_lines, lambda line: (line.service, line.event_type)
    ).items():
        durations = sorted(line.duration_ms for line in lines)
        buckets = Counter(
            bisect_right([50, 100, 500], duration) for duration in durations
        )
        p50, p99 = (
            durations[ceil(Fraction(percentile * len(lines), 100)) - 1]
            for percentile in (50, 99)
        )
        failures = sum(line.fate == "failed" for line in lines)
        yield *key, len(lines), failures, *(
            buckets[index] for index in range(4)
        ), p50, p99, p99 < 500


def dlq_log_search(tables):
    by_event = group_by(_parse_log_lines(tables), lambda line: line.event_id)
    for event_id, lines in by_event.items():
        subscription_ids = [
            line.subscription_id
            for line in lines
            if line.subscription_id is not None and event_id is not None
        ]
        for line in lines:
            if (
                line.fate == "dead_letter"
                and line.ts
                and at("2025-03-31 23:00") <= line.ts < at("2025-04-01")
            ):
                details = pick(line, "event_id source_topic dlq_reason retry_count")
                yield line.line_id, line.ts, min(
                    subscription_ids, default=None
                ), *details


def delivery_outcomes(tables):
    reports = (
        line
        for line in _parse_log_lines(tables)
        if line.msg in ("Kafka delivery confirmed", "Kafka delivery failed")
    )
    for key, lines in group_by(
        reports, lambda line: (line.topic, line.partition)
    ).items():
        confirmed_offsets = [
            line.offset for line in lines if line.msg.endswith("confirmed")
        ]
        max_offset = max(
            (offset for offset in confirmed_offsets if offset is not None), default=None
        )
        failures = len(lines) - len(confirmed_offsets)
        yield *key, len(confirmed_offsets), failures, max_offset, failures / len(lines)


def consumer_lag(tables):
    received = group_by(_receipts(tables), lambda line: coordinates(line)[:2])
    for key, records in group_by(
        tables.topic_records, lambda record: coordinates(record)[:2]
    ).items():
        if key[0] in TOPIC_TYPES:
            consumed_offset = max(
                (
                    line.kafka_offset
                    for line in received[key]
                    if line.kafka_offset is not None
                ),
                default=None,
            )
            pending_arrivals = [
                record.arrived_at
                for record in records
                if consumed_offset is None or record.kafka_offset > consumed_offset
            ]
            end_offset = max(record.kafka_offset for record in records)
            yield *key, end_offset, consumed_offset, len(pending_arrivals), min(
                pending_arrivals, default=None
            )


def message_trace(tables):
    lines = _timed_consumer_lines(tables)
    receipts = group_by((line for line in lines if line.msg == _RECEIVED), coordinates)
    outcomes = {
        line.event_id: line.fate
        for line in lines
        if line.fate and line.event_id is not None
    }
    for record in tables.topic_records:
        if record.kafka_topic in TOPIC_TYPES and record.arrived_at >= at("2025-03-20"):
            if deliveries := receipts[coordinates(record)]:
                outcome = outcomes.get(deliveries[0].event_id, "unfinished")
                yield *coordinates(record), len(deliveries), deliveries[
                    0
                ].ts, deliveries[0].event_id, outcome
            else:
                yield *coordinates(record), 0, None, None, "never_received"


def stream_stats(tables):
    def get_window_start(line):
        return line.ts.replace(second=line.ts.second // 30 * 30, microsecond=0)

    for window_start, lines in group_by(
        _timed_consumer_lines(tables), get_window_start
    ).items():
        outcomes = Counter(line.fate for line in lines)
        errors = sum(line.level in ("ERROR", "CRITICAL") for line in lines)
        yield window_start, outcomes["processed"], outcomes["skipped"], outcomes[
            "dead_letter"
        ], errors


def stream_stalled_messages(tables):
    for event_id, lines in group_by(
        _timed_consumer_lines(tables), lambda line: line.event_id
    ).items():
        for receipt in lines:
            if receipt.msg == _RECEIVED and event_id is not None:
                if not any(
                    line.fate
                    and receipt.ts <= line.ts <= receipt.ts + timedelta(seconds=60)
                    for line in lines
                ):
                    yield receipt.line_id, event_id, receipt.kafka_topic, receipt.ts
