"""Row-at-a-time reference implementation of value parsing, message validation and the state machine."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from types import SimpleNamespace
from uuid import UUID

from tests.tables import ANY

PLANS = ["basic", "premium", "enterprise"]
STATUSES = ["active", "expired", "cancelled", "pending_renewal", "suspended"]
TYPES = ["new_subscription", "renewal", "cancellation", "refund", "expiry", "extension"]
TOPIC_TYPES = {f"sub.{name}": name for name in TYPES}


def parse_object(raw):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        source = raw.decode() if isinstance(raw, bytes) else raw
        parsed = json.loads(
            source,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def text(value):
    return value if isinstance(value, str) else None


def one_of(*choices):
    return lambda value: value if isinstance(value, str) and value in choices else None


def uuid(value):
    if not isinstance(value, str):
        return None
    stripped = value.removeprefix("urn:uuid:")
    if stripped.startswith("{") and stripped.endswith("}"):
        stripped = stripped[1:-1].removeprefix("urn:uuid:")
    digits = stripped.replace("-", "")
    return str(UUID(digits)) if re.fullmatch("[0-9a-fA-F]{32}", digits) else None


def time(value):
    pattern = r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def number(value):
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        return Decimal(value)
    return value if isinstance(value, Decimal) else None


def int_between(min_value, max_value):
    def parse(value):
        parsed = number(value)
        in_range = parsed is not None and min_value <= parsed <= max_value
        return int(parsed) if in_range and Fraction(parsed).denominator == 1 else None

    return parse


integer = int_between(-(2**31), 2**31 - 1)
bigint = int_between(-(2**63), 2**63 - 1)
count = int_between(1, 2**31 - 1)


def money(value):
    parsed = number(value)
    if parsed is None or parsed.copy_abs() >= Decimal("99999999.995"):
        return None
    return parsed.quantize(Decimal("0.01"), ROUND_HALF_UP)


def amount(value):
    rounded = money(value)
    return (
        rounded
        if rounded is not None and rounded > 0 and rounded == number(value)
        else None
    )


def flag(value):
    if isinstance(value, str):
        literals = {True: "true t yes y on 1", False: "false f no n off 0"}
        return next(
            (
                boolean
                for boolean, tokens in literals.items()
                if value.lower() in tokens.split()
            ),
            None,
        )
    return (
        bool(value) if isinstance(value, (bool, Decimal)) and value in (0, 1) else None
    )


ENVELOPE = {
    "event_id": text,
    "event_type": one_of(*TYPES),
    "event_version": text,
    "occurred_at": time,
    "subscription_id": uuid,
    "customer_id": uuid,
    "idempotency_key": text,
}
PAYLOADS = {
    "new_subscription": {
        "plan": one_of(*PLANS),
        "amount_usd": amount,
        "expires_at": time,
        "auto_renew": flag,
        "source": one_of("web", "mobile", "cs_portal", "partner"),
    },
    "renewal": {
        "plan": one_of(*PLANS),
        "amount_usd": amount,
        "previous_expiry": time,
        "new_expiry": time,
        "renewal_attempt": count,
    },
    "cancellation": {
        "reason": one_of(
            "user_requested",
            "payment_failure",
            "cs_initiated",
            "fraud",
            "duplicate",
            "other",
        ),
        "cancelled_by": text,
        "effective_date": time,
        "refund_eligible": flag,
    },
    "refund": {
        "transaction_id": text,
        "refund_amount": amount,
        "original_amount": amount,
        "reason": one_of(
            "cancellation",
            "billing_error",
            "duplicate_charge",
            "cs_goodwill",
            "chargeback",
            "other",
        ),
        "initiated_by": text,
    },
    "expiry": {"plan": one_of(*PLANS), "expired_at": time, "auto_renew": flag},
    "extension": {
        "extended_by_days": count,
        "previous_expiry": time,
        "new_expiry": time,
        "reason": one_of(
            "goodwill",
            "service_outage",
            "promo_code",
            "payment_grace",
            "cs_reinstatement",
            "other",
        ),
        "extended_by": text,
    },
}
DEFAULTS = {
    ("new_subscription", "auto_renew"): True,
    ("new_subscription", "source"): "web",
    ("renewal", "renewal_attempt"): 1,
    ("cancellation", "refund_eligible"): False,
}
EVENT_COLUMNS = list(
    dict.fromkeys(name for fields in (ENVELOPE, *PAYLOADS.values()) for name in fields)
)


def day_key(subscription_id, event_type, occurred_at):
    return hashlib.sha256(
        f"{subscription_id}|{event_type}|{occurred_at.date()}".encode()
    ).hexdigest()


def parse_message(fields, topic=None, arrived_at=None):
    """Build an event from a parsed JSON object, with per-field `faults`, `unexpected` fields and a `valid` flag."""
    values, errors = dict.fromkeys(EVENT_COLUMNS), {}
    if fields is None:
        return SimpleNamespace(**values, faults={}, unexpected=[], valid=False)
    event_type = ENVELOPE["event_type"](
        fields.get("event_type", TOPIC_TYPES.get(topic))
    )
    parsers = ENVELOPE | PAYLOADS.get(event_type, {})
    defaults = {
        "event_id": ANY,
        "event_type": event_type,
        "event_version": "1.0",
        "occurred_at": arrived_at,
    }
    defaults |= {"idempotency_key": None} | {
        name: v for (kind, name), v in DEFAULTS.items() if kind == event_type
    }
    for name, parse in parsers.items():
        if name not in fields:
            values[name] = defaults.get(name)
            if name not in defaults:
                errors[name] = "missing"
        elif fields[name] is None:
            errors[name] = "null"
        elif parse(fields[name]) is None:
            errors[name] = (
                "type"
                if name in ENVELOPE and not isinstance(fields[name], str)
                else "value"
            )
        else:
            values[name] = parse(fields[name])
    if (
        values["refund_amount"]
        and values["original_amount"]
        and values["refund_amount"] > values["original_amount"]
    ):
        errors["refund_amount"] = "exceeds"
    unexpected = [name for name in fields if event_type and name not in parsers]
    valid = bool(event_type) and not errors and not unexpected
    if valid and values["idempotency_key"] is None:
        values["idempotency_key"] = day_key(
            values["subscription_id"], event_type, values["occurred_at"]
        )
    return SimpleNamespace(**values, faults=errors, unexpected=unexpected, valid=valid)


def get_payload_field(row, name):
    """Return the parsed value of a field in an audit row's payload."""
    fields = parse_object(row.event_payload)
    parse = PAYLOADS.get(row.event_type, {}).get(name)
    if fields is None or parse is None:
        return None
    return (
        parse(fields[name]) if name in fields else DEFAULTS.get((row.event_type, name))
    )


def next_status(status, event_type):
    match event_type, status:
        case "new_subscription", None:
            return "active"
        case "renewal", "active" | "pending_renewal" | "expired":
            return "active"
        case "cancellation", "active" | "pending_renewal" | "suspended":
            return "cancelled"
        case "refund", "active" | "expired" | "cancelled":
            return status
        case "expiry", "active" | "pending_renewal":
            return "expired"
        case "extension", _ if status in STATUSES:
            return "active"
    return None


def replay(events, statuses, ledger_keys, reject_late=False, keys_have_owners=True):
    """Set outcome, status_before and status_after on each event. Events must be valid and in replay order."""
    statuses = dict(statuses)
    key_owners = {}
    applied_keys = set()
    last_applied_at = {}
    for event in events:
        subscription_id = event.subscription_id
        key = event.idempotency_key
        event.status_before = statuses.get(subscription_id)
        if key in ledger_keys:
            event.outcome = "duplicate"
        elif (
            keys_have_owners
            and key_owners.setdefault(key, subscription_id) != subscription_id
        ):
            event.outcome = "key_conflict"
        elif (subscription_id, key) in applied_keys:
            event.outcome = "duplicate"
        elif reject_late and event.occurred_at < last_applied_at.get(
            subscription_id, event.occurred_at
        ):
            event.outcome = "late"
        elif next_status(event.status_before, event.event_type) is None:
            event.outcome = "illegal"
        else:
            event.outcome = "applied"
            statuses[subscription_id] = next_status(
                event.status_before, event.event_type
            )
            last_applied_at[subscription_id] = event.occurred_at
            applied_keys.add((subscription_id, key))
        event.status_after = statuses.get(subscription_id)
    return events


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def last_non_null(values):
    """Return the last value that is not None."""
    return next((value for value in reversed(list(values)) if value is not None), None)


def pick(row, columns):
    return tuple(getattr(row, name) for name in columns.split())


def coordinates(row):
    return row.kafka_topic, row.kafka_partition, row.kafka_offset
