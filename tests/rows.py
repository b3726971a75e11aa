"""Row factories for hand-written test cases. All ids, people and messages are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from uuid import UUID

from tests.tables import at

START = at("2025-01-10")
CUSTOMER_ID = str(UUID(int=0xC << 124))

_TERM = {"previous_expiry": at("2025-02-01"), "new_expiry": at("2025-03-03")}
_PAYLOADS = {
    "new_subscription": {
        "plan": "basic",
        "amount_usd": Decimal("4.99"),
        "expires_at": at("2025-02-01"),
    },
    "renewal": {"plan": "premium", "amount_usd": Decimal("9.99"), **_TERM},
    "cancellation": {
        "reason": "fraud",
        "cancelled_by": "user",
        "effective_date": at("2025-02-01"),
    },
    "refund": {
        "transaction_id": "charge-1",
        "refund_amount": Decimal("2.50"),
        "original_amount": Decimal("9.99"),
        "reason": "chargeback",
        "initiated_by": "cs_agent:7",
    },
    "expiry": {"plan": "basic", "expired_at": at("2025-02-01"), "auto_renew": False},
    "extension": {
        "extended_by_days": 30,
        "reason": "goodwill",
        "extended_by": "cs_agent:7",
        **_TERM,
    },
}


def subscription_id(number: int) -> str:
    return str(UUID(int=0xA << 124 | number))


def event(event_type: str, subscription: int = 1, minute: int = 0, **overrides) -> dict:
    """Build a valid event that occurs `minute` minutes after START."""
    envelope = {
        "event_id": f"{event_type}-{subscription}-{minute}",
        "event_type": event_type,
        "occurred_at": START + timedelta(minutes=minute),
        "subscription_id": subscription_id(subscription),
        "customer_id": CUSTOMER_ID,
    }
    return envelope | _PAYLOADS[event_type] | overrides


def make_topic_records(*messages: dict | bytes | None) -> list[dict]:
    """Build topic records that arrive one second apart, in the given order."""
    return [
        {
            "record_key": b"key",
            "record_value": (
                json.dumps(message, default=str).encode()
                if isinstance(message, dict)
                else message
            ),
            "kafka_topic": f"sub.{message.get('event_type', 'renewal') if isinstance(message, dict) else 'renewal'}",
            "kafka_partition": 0,
            "kafka_offset": offset,
            "arrived_at": START + timedelta(days=1, seconds=offset),
        }
        for offset, message in enumerate(messages)
    ]


def make_outbox_rows(*events: dict) -> list[dict]:
    """Build outbox rows queued one second apart, in the given order."""
    return [
        row | {"queued_at": START + timedelta(days=1, seconds=index)}
        for index, row in enumerate(events)
    ]


def subscription(number: int, status: str = "active", **overrides) -> dict:
    timestamps = dict.fromkeys(
        ("started_at", "created_at", "updated_at"), at("2024-06-01")
    )
    plan_fields = {
        "plan": "basic",
        "amount_usd": Decimal("4.99"),
        "expires_at": at("2025-02-01"),
        "auto_renew": True,
    }
    return (
        {"id": subscription_id(number), "customer_id": CUSTOMER_ID, "status": status}
        | timestamps
        | plan_fields
        | overrides
    )


def make_charge(
    charge_id: int, charged_at: str, subscription: int = 1, **overrides
) -> dict:
    """Build a charge row, defaulting to a successful first attempt at a 30-day renewal."""
    payer_fields = {
        "subscription_id": subscription_id(subscription),
        "customer_id": CUSTOMER_ID,
        "payment_method": "card",
    }
    charge_fields = {
        "charge_kind": "renewal",
        "plan": "basic",
        "term_days": 30,
        "attempt": 1,
        "succeeded": True,
    }
    return (
        {"charge_id": charge_id, "charged_at": at(charged_at)}
        | payer_fields
        | charge_fields
        | overrides
    )


def request(
    request_id: int, kind: str, requested_at: str, subscription: int = 1, **overrides
) -> dict:
    agent_fields = {"agent_id": "7", "agent_role": "agent", "reason": "other"}
    overrides = {"subscription_id": subscription_id(subscription)} | overrides
    return (
        {
            "request_id": request_id,
            "request_kind": kind,
            "requested_at": at(requested_at),
        }
        | agent_fields
        | overrides
    )


def make_audit_rows(*events: dict) -> list[dict]:
    """Build audit rows with sequential ids starting at 1."""
    return [
        row
        | {
            "id": row_id,
            "event_payload": json.dumps(row, default=str),
            "created_at": row["occurred_at"],
        }
        for row_id, row in enumerate(events, start=1)
    ]


def make_dead_letters(*payloads: dict | str, **overrides) -> list[dict]:
    """Build unresolved dead-letter queue rows with sequential ids starting at 1."""
    return [
        {
            "id": row_id,
            "source_topic": "sub.renewal",
            "event_payload": (
                payload
                if isinstance(payload, str)
                else json.dumps(payload, default=str)
            ),
            "created_at": START,
            **overrides,
        }
        for row_id, payload in enumerate(payloads, start=1)
    ]
