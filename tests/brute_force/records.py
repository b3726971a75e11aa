"""Reference implementations of the jobs that read the event log, outbox, service requests and dead letters."""

import base64
import hashlib
from collections import Counter
from copy import copy
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

from tests.brute_force import rules
from tests.brute_force.rules import (
    ENVELOPE,
    EVENT_COLUMNS,
    TOPIC_TYPES,
    TYPES,
    coordinates,
    group_by,
    pick,
)
from tests.tables import ANY, at


def _parse_records(tables):
    """Return the event topic records in arrival order, each with its parsed message fields."""
    decoded = []
    for record in sorted(
        tables.topic_records, key=lambda row: (row.arrived_at, *coordinates(row))
    ):
        if record.kafka_topic in TOPIC_TYPES:
            fields = rules.parse_object(record.record_value)
            message = rules.parse_message(fields, record.kafka_topic, record.arrived_at)
            decoded.append(
                SimpleNamespace(**vars(record), **vars(message), fields=fields)
            )
    return decoded


def _parse_outbox(tables):
    """Parse the outbox events into messages, in queue order."""

    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat()
        return Decimal(value) if type(value) is int else value

    return [
        rules.parse_message(
            {
                k: to_json_value(v)
                for k, v in vars(row).items()
                if v is not None and k != "queued_at"
            }
        )
        for row in sorted(
            tables.outbox_events, key=lambda row: (row.queued_at, row.event_id)
        )
    ]


def _valid(events):
    return [event for event in events if event.valid]


def _statuses(tables):
    return {row.id: row.status for row in tables.subscriptions}


def _ledger_keys(tables):
    return {row.idempotency_key for row in tables.txn_ledger}


def _applied_in_event_order(tables, events, tiebreaker):
    ordered = sorted(
        events, key=lambda e: (e.occurred_at, TYPES.index(e.event_type), tiebreaker(e))
    )
    return [
        e
        for e in rules.replay(ordered, _statuses(tables), _ledger_keys(tables))
        if e.outcome == "applied"
    ]


def _applied_outbox(tables):
    return _applied_in_event_order(
        tables, _valid(_parse_outbox(tables)), lambda event: event.event_id
    )


def _applied_records(tables):
    return _applied_in_event_order(tables, _valid(_parse_records(tables)), coordinates)


def _apply_events_to_subscriptions(tables, applied):
    rows = {row.id: copy(row) for row in tables.subscriptions}
    for event in applied:
        if event.event_type == "refund":
            continue
        if event.event_type == "new_subscription":
            rows[event.subscription_id] = SimpleNamespace(
                id=event.subscription_id,
                customer_id=event.customer_id,
                expires_at=event.expires_at,
                auto_renew=event.auto_renew,
                started_at=event.occurred_at,
                created_at=event.occurred_at,
                cancelled_at=None,
            )
        row = rows[event.subscription_id]
        row.status, row.updated_at = event.status_after, event.occurred_at
        if event.event_type in ("new_subscription", "renewal"):
            row.plan, row.amount_usd = event.plan, event.amount_usd
        if event.event_type in ("renewal", "extension"):
            row.expires_at = event.new_expiry
        if event.event_type == "cancellation":
            row.cancelled_at = event.occurred_at
        if event.event_type == "extension":
            row.cancelled_at = None
    return list(rows.values())


def _signed_amount(event):
    return -event.refund_amount if event.event_type == "refund" else event.amount_usd


def _is_utf8(raw):
    return raw is None or raw.decode(errors="ignore").encode() == raw


def _deduplicate_by_key(events):
    return [
        group[0]
        for group in group_by(events, lambda event: event.idempotency_key).values()
    ]


def decode_events(tables):
    return [
        (*coordinates(r), *pick(r, " ".join(EVENT_COLUMNS)))
        for r in _valid(_parse_records(tables))
    ]


def validate_envelope(tables):
    for record in _parse_records(tables):
        if record.fields is None:
            yield (
                *coordinates(record),
                "record",
                "not_object" if _is_utf8(record.record_value) else "not_utf8",
            )
        yield from (
            (*coordinates(record), *error)
            for error in record.faults.items()
            if error[0] in ENVELOPE
        )


def validate_payloads(tables):
    for r in _parse_records(tables):
        yield from (
            (*coordinates(r), r.event_type, *error)
            for error in r.faults.items()
            if error[0] not in ENVELOPE
        )


def peek_envelope(tables):
    for record in tables.topic_records:
        fields = rules.parse_object(record.record_value) or {}
        topic = (
            f"sub.{fields['event_type']}" if fields.get("event_type") in TYPES else None
        )
        envelope = [rules.text(fields.get(name)) for name in ENVELOPE]
        yield (*coordinates(record), *envelope, topic, topic and f"{topic}.dlq")


def detect_schema_drift(tables):
    occurrences = [
        (r.event_type, name, r.arrived_at)
        for r in _parse_records(tables)
        for name in r.unexpected
    ]
    return [
        (*key, len(group), group[0][2], group[-1][2])
        for key, group in group_by(occurrences, lambda row: row[:2]).items()
    ]


def topic_health(tables):
    by_topic = group_by(_parse_records(tables), lambda record: record.kafka_topic)
    for topic, topic_type in TOPIC_TYPES.items():
        valid = _valid(by_topic[topic])
        error_counts = (
            len(by_topic[topic]) - len(valid),
            sum(r.record_key != r.fields["subscription_id"].encode() for r in valid),
            sum(
                r.idempotency_key
                != rules.day_key(r.subscription_id, r.event_type, r.occurred_at)
                for r in valid
            ),
            sum(r.event_type != topic_type for r in valid),
            sum(r.kafka_topic == f"{topic}.dlq" for r in tables.topic_records),
        )
        yield topic, len(by_topic[topic]), *error_counts, bool(
            by_topic[topic]
        ) and not any(error_counts)


def route_dead_letters(tables):
    invalid = [record for record in _parse_records(tables) if not record.valid]
    for dlq_id, record in enumerate(
        invalid, start=max((row.id for row in tables.dlq_events), default=0) + 1
    ):
        raw = record.record_value or b""
        payload = (raw if _is_utf8(raw) else base64.b64encode(raw)).decode()
        dead_letter = (payload, not _is_utf8(raw), ANY, 0, False, record.arrived_at)
        yield dlq_id, *coordinates(record), f"{record.kafka_topic}.dlq", *dead_letter


def publish_events(tables):
    return [
        (
            event.event_id,
            f"sub.{event.event_type}",
            event.subscription_id,
            event.idempotency_key,
            ANY,
        )
        for event in _valid(_parse_outbox(tables))
    ]


def resolve_transitions(tables):
    statuses = _statuses(tables)
    for event in tables.outbox_events:
        status = statuses.get(event.subscription_id)
        next_status = rules.next_status(status, event.event_type)
        yield event.event_id, event.event_type, status, next_status is not None, next_status, (
            None if next_status else ANY
        )


def replay_lifecycle(tables):
    events = _parse_outbox(tables)
    _applied_in_event_order(tables, _valid(events), lambda event: event.event_id)
    for event in events:
        if event.valid:
            yield pick(
                event, "event_id subscription_id outcome status_before status_after"
            )
        else:
            yield event.event_id, None, "invalid", None, None


def subscription_snapshot(tables):
    for row in _apply_events_to_subscriptions(tables, _applied_outbox(tables)):
        details = pick(
            row, "plan status started_at expires_at cancelled_at amount_usd auto_renew"
        )
        yield row.id, row.customer_id, *details, row.created_at, row.updated_at


def transaction_ledger(tables):
    for e in _applied_records(tables):
        status = "refunded" if e.event_type == "refund" else "success"
        details = pick(e, "subscription_id customer_id event_type")
        yield e.idempotency_key, ANY, *details, status, _signed_amount(e), *coordinates(
            e
        ), e.occurred_at


def lifecycle_audit(tables):
    first_id = max((row.id for row in tables.lifecycle_events), default=0) + 1
    for audit_id, event in enumerate(_applied_outbox(tables), start=first_id):
        actor = rules.last_non_null(
            ["system", event.cancelled_by, event.initiated_by, event.extended_by]
        )
        transition = pick(
            event, "subscription_id customer_id event_type status_before status_after"
        )
        yield audit_id, *transition, actor, ANY, event.occurred_at


def backfill_warehouse(tables):
    applied = _applied_records(tables)
    event_counts = Counter(
        row.subscription_id for row in [*tables.lifecycle_events, *applied]
    )
    net_usd = Counter()
    for row in tables.txn_ledger:
        net_usd[row.subscription_id] += (
            (row.amount_usd or 0) if row.status in ("success", "refunded") else 0
        )
    for event in applied:
        net_usd[event.subscription_id] += _signed_amount(event) or 0
    for row in _apply_events_to_subscriptions(tables, applied):
        yield *pick(row, "id plan status expires_at amount_usd"), event_counts[
            row.id
        ], net_usd[row.id]


def apply_cs_actions(tables):
    actors = {row.request_id: f"cs_agent:{row.agent_id}" for row in tables.cs_requests}
    request_times = {row.request_id: row.requested_at for row in tables.cs_requests}
    event_types_by_job = {
        "build_cancellations": "cancellation",
        "prorate_refunds": "refund",
        "build_extensions": "extension",
    }
    events = [
        SimpleNamespace(
            request_id=request_id,
            subscription_id=subscription_id,
            idempotency_key=key,
            event_type=event_type,
            occurred_at=request_times[request_id],
        )
        for job, event_type in event_types_by_job.items()
        for request_id, outcome, subscription_id, *_, key in tables.sql_result(job)
        if outcome == "published"
    ]
    _applied_in_event_order(tables, events, lambda event: event.request_id)
    for e in events:
        result = pick(e, "outcome status_before status_after")
        yield e.request_id, e.event_type, e.subscription_id, actors[
            e.request_id
        ], *result


def redrive_dead_letters(tables):
    statuses = _statuses(tables)
    applied_keys = _ledger_keys(tables)
    pending = {}
    for dead_letter in sorted(tables.dlq_events, key=lambda row: row.id):
        if not dead_letter.resolved:
            event = rules.parse_message(
                rules.parse_object(dead_letter.event_payload),
                dead_letter.source_topic,
                dead_letter.created_at,
            )
            if event.valid:
                pending[dead_letter.id] = event
            else:
                yield dead_letter.id, "invalid", None
    pass_no, previous_pending_count = 0, None
    while len(pending) != previous_pending_count:
        pass_no = pass_no + 1
        previous_pending_count = len(pending)
        for dlq_id, event in list(pending.items()):
            next_status = rules.next_status(
                statuses.get(event.subscription_id), event.event_type
            )
            if event.idempotency_key in applied_keys:
                yield dlq_id, "duplicate", pass_no
            elif next_status:
                statuses[event.subscription_id] = next_status
                applied_keys.add(event.idempotency_key)
                yield dlq_id, "applied", pass_no
            else:
                continue
            del pending[dlq_id]
    yield from ((dlq_id, "stuck", None) for dlq_id in pending)


def stream_to_warehouse(tables):
    records = _parse_records(tables)
    rules.replay(
        _valid(records), _statuses(tables), _ledger_keys(tables), reject_late=True
    )
    for record in records:
        result = (
            pick(record, "subscription_id outcome status_after")
            if record.valid
            else (None, "invalid", None)
        )
        yield *coordinates(record), *result


def stream_ingest(tables):
    for record in _parse_records(tables):
        if record.valid:
            details = pick(
                record, "event_type subscription_id occurred_at idempotency_key"
            )
            yield *coordinates(record), "events", *details
        else:
            yield *coordinates(
                record
            ), f"{record.kafka_topic}.dlq", None, None, None, None


def stream_dedup(tables):
    def get_dedup_key(record):
        return tuple(
            rules.text((record.fields or {}).get(name))
            for name in ("event_id", "idempotency_key")
        )

    for dedup_key, records in group_by(_parse_records(tables), get_dedup_key).items():
        if None not in dedup_key:
            yield *dedup_key, *coordinates(records[0]), records[0].arrived_at


def stream_lifecycle(tables):
    events = rules.replay(
        _valid(_parse_outbox(tables)),
        _statuses(tables),
        set(),
        reject_late=True,
        keys_have_owners=False,
    )
    for subscription_id, history in group_by(
        events, lambda event: event.subscription_id
    ).items():
        outcomes = Counter(event.outcome for event in history)
        counts = [
            outcomes[name] for name in ("applied", "duplicate", "late", "illegal")
        ]
        last_applied_at = rules.last_non_null(
            event.occurred_at for event in history if event.outcome == "applied"
        )
        yield subscription_id, history[-1].status_after, *counts, last_applied_at


def stream_notifications(tables):
    emails = {row.id: row.email for row in tables.customers}
    notifiable_events = [
        event
        for event in _valid(_parse_outbox(tables))
        if event.event_type in ("new_subscription", "expiry")
    ]
    for e in _deduplicate_by_key(notifiable_events):
        expiry_notice = "charge_failed" if e.auto_renew else "auto_renew_off"
        notice = expiry_notice if e.event_type == "expiry" else "welcome"
        yield e.idempotency_key, notice, e.subscription_id, emails.get(
            e.customer_id
        ), e.plan, e.occurred_at


def stream_revenue(tables):
    payment_types = ("new_subscription", "renewal", "refund")
    payments = _deduplicate_by_key(
        record
        for record in _valid(_parse_records(tables))
        if record.event_type in payment_types
    )
    for day, events in group_by(
        payments, lambda event: event.occurred_at.date()
    ).items():
        new_usd, renewal_usd, refund_usd = (
            sum(abs(_signed_amount(e)) for e in events if e.event_type == t)
            for t in payment_types
        )
        yield day, len(
            events
        ), new_usd, renewal_usd, refund_usd, new_usd + renewal_usd - refund_usd


def reconcile_event_log(tables):
    payloads = (
        rules.parse_object(row.event_payload) or {} for row in tables.dlq_events
    )
    dlq_keys = {rules.text(payload.get("idempotency_key")) for payload in payloads}
    by_partition = group_by(tables.txn_ledger, lambda row: coordinates(row)[:2])
    for r in _parse_records(tables):
        offsets = [
            row.kafka_offset
            for row in by_partition[coordinates(r)[:2]]
            if row.kafka_offset is not None
        ]
        if offsets and r.kafka_offset <= max(offsets):
            key = r.idempotency_key if r.valid else None
            ledger_rows = [
                row
                for row in tables.txn_ledger
                if coordinates(row) == coordinates(r)
                or (r.valid and row.idempotency_key == key)
            ]
            if not r.valid or len(ledger_rows) > 1:
                finding = "booked_twice" if r.valid else "invalid"
            elif ledger_rows:
                expected = (r.subscription_id, r.event_type, _signed_amount(r))
                finding = (
                    "booked"
                    if pick(ledger_rows[0], "subscription_id event_type amount_usd")
                    == expected
                    else "differs"
                )
            else:
                finding = "dead_letter" if key in dlq_keys else "lost"
            yield *coordinates(r), key, len(ledger_rows), finding


def key_collisions(tables):
    compared_columns = sorted(
        set(EVENT_COLUMNS) - {"event_id", "event_version", "occurred_at"}
    )
    for messages in group_by(
        _valid(_parse_records(tables)), lambda record: record.idempotency_key
    ).values():
        (original, *_), *collisions = group_by(
            messages, lambda record: pick(record, " ".join(compared_columns))
        ).values()
        for first, *duplicates in collisions:
            differing_columns = [
                name
                for name in compared_columns
                if getattr(first, name) != getattr(original, name)
            ]
            identifiers = pick(first, "idempotency_key subscription_id event_type")
            yield *coordinates(first), *identifiers, 1 + len(
                duplicates
            ), differing_columns, _signed_amount(first)


def sync_database(tables):
    applied = _applied_records(tables)
    customer_ids = {row.id for row in tables.customers}
    existing_rows = {row.id: vars(row) for row in tables.subscriptions}
    subscription_ids = set(existing_rows)
    for row in _apply_events_to_subscriptions(tables, applied):
        old_row = existing_rows.get(row.id, {})
        changed_columns = sorted(
            name
            for name, value in old_row.items()
            if name != "updated_at" and getattr(row, name) != value
        )
        if (changed_columns or not old_row) and (
            row.customer_id not in customer_ids or len(row.plan) > 50
        ):
            yield "subscriptions", row.id, "refused", changed_columns
        elif changed_columns or not old_row:
            subscription_ids.add(row.id)
            yield "subscriptions", row.id, (
                "update" if old_row else "insert"
            ), changed_columns
    for event in applied:
        has_valid_foreign_keys = (
            event.customer_id in customer_ids
            and event.subscription_id in subscription_ids
        )
        actor = rules.last_non_null(
            ["system", event.cancelled_by, event.initiated_by, event.extended_by]
        )
        for table, within_length_limit in (
            ("txn_ledger", len(event.idempotency_key) <= 255),
            ("lifecycle_events", len(actor) <= 100),
        ):
            yield table, event.idempotency_key, (
                "insert"
                if has_valid_foreign_keys and within_length_limit
                else "refused"
            ), []


def relay_event_log(tables):
    known_topics = {
        "sub.audit_log",
        *TOPIC_TYPES,
        *(f"{topic}.dlq" for topic in TOPIC_TYPES),
    }
    run_records, sequence_numbers = [], Counter()
    for partition in group_by(
        sorted(tables.topic_records, key=coordinates), lambda r: coordinates(r)[:2]
    ).values():
        run_no = 1
        for record in partition:
            run_no = 2 if record.arrived_at >= at("2025-02-15") else run_no
            run_records.append((run_no, record))
    for run_no, r in sorted(run_records, key=lambda item: item[0]):
        size = len(r.record_key or b"") + len(r.record_value or b"")
        outcome = (
            "unknown_topic"
            if r.kafka_topic not in known_topics
            else "too_large" if size > 1000 else "confirmed"
        )
        is_sequenced = outcome == "confirmed" and r.record_key is not None
        sequence_numbers[r.kafka_topic, r.record_key] += is_sequenced
        digest = (
            None
            if r.record_value is None
            else hashlib.sha256(r.record_value).hexdigest()
        )
        yield *coordinates(r), run_no, outcome, digest, (
            sequence_numbers[r.kafka_topic, r.record_key] if is_sequenced else None
        )
