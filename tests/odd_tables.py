"""Generate small tables of random edge-case rows from a seed.

All data is synthetic, including the names, addresses and corrupted messages.
Values are sampled from small pools so that ties, duplicate keys and boundary cases are common.
The data is skewed: one subscription accounts for about half of all rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import UUID

from tests.brute_force.rules import PLANS, STATUSES, TYPES, day_key
from tests.tables import Tables, at, write_tables

CUSTOMER_IDS = [str(UUID(int=0xC0FFEE << 100 | number)) for number in range(8)]
SUBSCRIPTION_IDS = [str(UUID(int=0xABCDEF << 100 | number)) for number in range(30)]
TRANSACTION_IDS = [str(UUID(int=0xFACADE << 100 | number)) for number in range(120)]

ACTORS = [
    "user",
    " user",
    "customer",
    "system",
    "billing_system",
    "",
    "cs_agent",
    "cs_agent:",
    "CS_Agent:7",
]
ACTORS += ["cs_agent:7"] * 6 + ["cs_agent:équipe:2"]

OTHER_TOPICS = ["sub.refund", "sub.refund.dlq", "sub.audit_log", "a/b=c*", ""]

LOG_MESSAGES = ["kafka message received"] * 4 + [
    "kafka message processed",
    "kafka message failed",
    "starting",
]
LOG_MESSAGES += ["duplicate event skipped", "routing message to DLQ"]
LOG_MESSAGES += ["Kafka delivery confirmed", "Kafka delivery failed"]

# Raw JSON values covering valid, borderline and invalid inputs for each field type.
EDGE_CASE_VALUES = r"""
null | true | false | 0 | 1 | -1 | 2 | 1.0 | 1.5 | 1e2 | 1E-2 | 1e-30 | 1e400 | 9.99 | 9.990 | 9.999 | 0.005
99999999.99 | 99999999.995 | 100000000 | 2147483647 | 2147483648 | 9223372036854775808 | 9.9900000000000000000001
12345678901234567890123456789012 | [] | {} | ["basic"] | {"plan": "basic"} | "" | " " | "2" | " 2" | "2\n" | "2."
".5" | "+2" | "002" | "1e2" | "9,99" | "9.990" | "-9.99" | "NaN" | "Infinity" | "٣" | "TRUE" | "Off" | "y" | "maybe"
"Basic" | "basic" | "basic " | "other" | "active" | "refund" | "active" | "größe \"x\" \\ \n 😀" | "2025"
"2025-1-5" | "2025-02-30" | "2024-02-29" | "2025-01-05Z" | "2025-01-05T" | "2025-01-05T24:00" | "2025-01-05T10:60"
"2025-03-09 02:30" | "2025-01-05T10:00Z" | "2025-01-05T23:30-05:30" | "2025-01-05T10:00:60" | "T10:00:00"
"2025-01-05T10:00:00.5+23:59" | "2025-01-05T00:00:00.000001+14:00" | "2025-01-05T10:00:00Z\n" | " 2025-01-05"
"2025-01-05T10:00:00+24:00" | "2025-01-05T10:00:00." | "1969-12-31T23:59:59.999999" | "2025-01-05T10:00:00-00:30"
""".strip().replace("\n", " | ").split(" | ")

# Format strings that wrap or truncate a JSON object. The result may or may not be a single valid object.
JSON_WRAPPERS = [
    " \n\t%s\r\n",
    "%s x",
    "%s{}",
    "%s,1",
    "%s]",
    "%s,1] ",
    "[%s]",
    "\ufeff%s",
    "%s\x00",
    "/**/%s",
    "%.40s",
]
INVALID_MESSAGES = [
    None,
    "",
    "{}",
    "null",
    "17",
    '"ping"',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": 01}',
    '{"\n": 1}',
]


class _RandomRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, default, *alternatives):
        return self.pick(alternatives) if self.chance(0.15) else default

    def time(self, start_date: str, days: int) -> datetime:
        """Return a random timestamp, usually within a microsecond of midnight."""
        offset = self.pick(
            [
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(microseconds=1),
                timedelta(hours=2),
            ]
        )
        return at(start_date) + timedelta(days=self.random.randrange(days)) + offset

    def subscription(self) -> str:
        return SUBSCRIPTION_IDS[0] if self.chance(0.5) else self.pick(SUBSCRIPTION_IDS)

    def spelling(self, uuid: str) -> str:
        return self.mostly(
            uuid,
            uuid.upper(),
            uuid.replace("-", ""),
            f"{{{uuid}}}",
            f"urn:uuid:{uuid}",
            f"{uuid}0",
        )

    def money(self) -> Decimal:
        return Decimal(
            self.mostly(
                self.pick(["4.99", "9.99", "10.05"]),
                "0",
                "-4.99",
                "0.01",
                "99999999.99",
            )
        )

    def key(self) -> str:
        return f"key-{self.random.randrange(400)}"

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
        self.random.shuffle(rows)
        return rows

    def event(self, event_type: str, occurred_at: datetime) -> dict:
        def sample_expiry() -> datetime:
            return at("2025-01-01") + timedelta(days=self.random.randrange(4))

        original_amount = self.pick([Decimal("9.99"), Decimal("10.05")])
        plan_fields = {
            "plan": self.mostly(self.pick(PLANS), "basic", "gold"),
            "amount_usd": self.money(),
        }
        expiry_fields = {
            "previous_expiry": sample_expiry(),
            "new_expiry": sample_expiry(),
        }
        payloads = {
            "new_subscription": {
                **plan_fields,
                "expires_at": sample_expiry(),
                "auto_renew": self.chance(0.5),
                "source": "mobile",
            },
            "renewal": {
                **plan_fields,
                **expiry_fields,
                "renewal_attempt": self.mostly(1, 0, 2, 3),
            },
            "cancellation": {
                "reason": self.pick(["fraud", "other"]),
                "cancelled_by": self.pick(ACTORS),
                "effective_date": sample_expiry(),
                "refund_eligible": self.chance(0.5),
            },
            "refund": {
                "transaction_id": self.mostly(
                    self.pick(TRANSACTION_IDS[:8]),
                    TRANSACTION_IDS[0].upper(),
                    "ÜNKNOWN",
                ),
                "refund_amount": self.money(),
                "original_amount": original_amount,
                "reason": self.mostly("chargeback", "other", "fraud"),
                "initiated_by": self.pick(ACTORS),
            },
            "expiry": {
                "plan": plan_fields["plan"],
                "expired_at": sample_expiry(),
                "auto_renew": self.chance(0.5),
            },
            "extension": {
                **expiry_fields,
                "extended_by_days": 7,
                "reason": "goodwill",
                "extended_by": self.pick(ACTORS),
            },
        }
        fields = {
            "event_id": f"event-{self.random.randrange(40)}",
            "event_type": event_type,
            "event_version": "1.0",
            "occurred_at": occurred_at,
            "subscription_id": self.spelling(self.subscription()),
            "customer_id": self.spelling(self.pick(CUSTOMER_IDS)),
            **(
                {"idempotency_key": self.mostly(self.key(), "key-hot")}
                if self.chance(0.7)
                else {}
            ),
            **payloads[event_type],
        }
        if self.chance(0.15):
            del fields[self.pick(list(fields))]
        return fields

    def text(self, value: object) -> str:
        return (
            value.isoformat(self.mostly("T", " "))
            if isinstance(value, datetime)
            else str(value)
        )

    def document(self, fields: dict, faults: float = 0.2) -> str | None:
        """Serialize fields to JSON, randomly injecting edge-case values, extra fields or malformed syntax."""
        values = {
            name: json.dumps(value, default=self.text) for name, value in fields.items()
        }
        if values and self.chance(faults):
            values[self.pick(list(values))] = self.pick(EDGE_CASE_VALUES)
        if self.chance(faults / 4):
            values[self.pick(["Plan", "source", "reason", "a.b", "größe", ""])] = (
                self.pick(EDGE_CASE_VALUES)
            )
        text = (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in values.items())
            + "}"
        )
        return (
            self.pick([self.pick(JSON_WRAPPERS) % text, self.pick(INVALID_MESSAGES)])
            if self.chance(faults / 3)
            else text
        )

    def customer_row(self, customer_id: str) -> dict:
        emails = [
            "a@b.c",
            " a@b.c",
            "a@b.c\n",
            "a@@b.c",
            "@b.c",
            "a@.c",
            "a@b.",
            "a@..c",
            "a\x0b@b.c",
            "é@ü.ö",
        ]
        return {
            "id": customer_id,
            "email": self.pick(
                [
                    *emails,
                    *(f"user{self.random.randrange(60)}@example.com" for _ in emails),
                ]
            ),
            "name": self.pick([None, "", "Made Up", "名前", "😀" * 255]),
            "country": self.pick([None, "IN", "in", "USA", "", "😀😀"]),
            "created_at": at("2023-12-01"),
            "updated_at": at("2023-12-02"),
        }

    def subscription_row(self, subscription_id: str) -> dict:
        return {
            "id": subscription_id,
            "customer_id": self.pick([CUSTOMER_IDS[0]] * 6 + CUSTOMER_IDS),
            "plan": self.mostly(self.pick(PLANS), "Basic", "basic ", "unknown"),
            "status": self.pick(["active"] * 5 + STATUSES),
            "started_at": self.pick([at("2024-12-01"), self.time("2023-12-30", 370)]),
            "expires_at": self.time("2024-12-31", 17),
            "cancelled_at": self.mostly(None, at("2024-12-15")),
            "amount_usd": self.money(),
            "auto_renew": self.chance(0.7),
            "created_at": at("2023-12-01"),
            "updated_at": at("2023-12-02"),
        }

    def ledger_row(self, transaction_id: str) -> dict:
        daily_key = day_key(
            SUBSCRIPTION_IDS[0], self.pick(TYPES), self.time("2025-01-02", 4)
        )
        return {
            "id": transaction_id,
            "subscription_id": self.subscription(),
            "customer_id": self.pick(CUSTOMER_IDS),
            "event_type": self.pick(["renewal"] * 6 + TYPES),
            "status": self.mostly("success", "failed", "refunded", "pending"),
            "amount_usd": self.mostly(self.money(), None),
            "idempotency_key": self.mostly(
                self.pick([None, None, self.key()]), None, daily_key
            ),
            "kafka_offset": self.mostly(self.random.randrange(60), None),
            "kafka_partition": self.mostly(self.random.randrange(2), None),
            "kafka_topic": self.mostly(f"sub.{self.pick(TYPES)}", None),
            "processed_at": self.time(self.pick(["2024-11-30", "2024-12-14"]), 3),
            "metadata": self.mostly("{}", None, ' {"a" : 1}'),
        }

    def trail_row(self, row_id: int) -> dict:
        event_type = self.pick(TYPES)
        created_at = self.pick(
            [self.time("2023-10-30", 440), self.time("2024-11-30", 34)]
        )
        return {
            "id": row_id,
            "subscription_id": self.subscription(),
            "customer_id": self.pick(CUSTOMER_IDS),
            "event_type": self.mostly(event_type, *TYPES),
            "previous_status": self.pick([None, "active", "active", *STATUSES]),
            "new_status": self.pick([None, *["active"] * 5, *STATUSES]),
            "performed_by": self.mostly(self.pick(ACTORS), None),
            "notes": self.pick([None, "", 'say "hi"\\\n\x00 größe 😀']),
            "event_payload": self.document(self.event(event_type, created_at)),
            "created_at": created_at,
        }

    def letter_row(self, row_id: int) -> dict:
        event_type = self.pick(TYPES)
        created_at = self.time("2024-12-01", 20)
        return {
            "id": row_id,
            "source_topic": self.mostly(
                f"sub.{event_type}", "sub.renewal", "elsewhere"
            ),
            "event_payload": self.document(
                self.event(event_type, created_at), faults=0.05
            )
            or "",
            "error_reason": self.pick(
                [None, "", "gave up after 3 tries", "gave up after 12 tries"]
            ),
            "retry_count": self.pick([None, 0, 5]),
            "resolved": self.mostly(False, None, True),
            "created_at": created_at,
        }

    def record_row(self, offset: int) -> dict:
        event_type = self.pick(TYPES)
        arrived_at = self.time("2025-02-20", 3) + timedelta(days=offset // 20)
        fields = self.event(
            event_type, arrived_at - timedelta(days=self.mostly(0, 1, 30))
        )
        text = self.document(fields)
        value = None if text is None else text.encode()
        return {
            "record_key": self.mostly(
                str(fields.get("subscription_id")).encode(), None, b"", b"\xff\x00"
            ),
            "record_value": (
                (value or b"") + b"\xed\xa0\x80" if self.chance(0.02) else value
            ),
            "kafka_topic": self.mostly(f"sub.{event_type}", *OTHER_TOPICS),
            "kafka_partition": self.random.randrange(3),
            "kafka_offset": offset,
            "arrived_at": arrived_at,
        }

    def outbox_row(self, number: int) -> dict:
        queued_at = self.time("2025-01-01", 40)
        occurred_at = queued_at - timedelta(hours=self.mostly(0, -1, 1, 72))
        required_fields = {
            "occurred_at": occurred_at,
            "subscription_id": "",
            "customer_id": "",
            "event_type": "Renewal",
        }
        extra_fields = (
            self.pick([{"source": "web"}, {"auto_renew": False}])
            if self.chance(0.04)
            else {}
        )
        event = (
            required_fields | self.event(self.pick(TYPES), occurred_at) | extra_fields
        )
        return event | {
            "event_id": f"{self.pick('aAéz😀ｚ')}{number}",
            "queued_at": queued_at,
        }

    def log_row(self, line_id: int) -> dict:
        jitter = timedelta(
            seconds=30 * self.random.randrange(-4, 5),
            microseconds=self.pick([0, 0, -1, 1]),
        )
        ts = self.pick([at("2025-03-31 23:00"), at("2025-04-01")]) + jitter
        fields = {
            "ts": ts,
            "level": self.pick(["INFO", "ERROR", "CRITICAL", "error"]),
            "service": self.mostly("consumer", "producer", None),
            "msg": self.pick(LOG_MESSAGES),
            "exc_info": self.mostly(None, "line one\nline two"),
            "event_type": self.mostly("renewal", "refund", None),
            "event_id": self.mostly(
                f"event-{self.random.randrange(30)}", "event-0", None
            ),
            "subscription_id": self.mostly(self.pick(SUBSCRIPTION_IDS), None),
            "duration_ms": self.pick(
                [
                    49.99,
                    50,
                    100,
                    499.99,
                    500,
                    "12.5",
                    -1,
                    self.random.randrange(1000) / 4,
                ]
            ),
            "success": self.chance(0.5),
            "retry_count": 2,
            **dict.fromkeys(
                ("kafka_topic", "topic", "source_topic"),
                self.mostly("sub.refund", "sub.renewal", None),
            ),
            **dict.fromkeys(
                ("kafka_partition", "partition"),
                self.mostly(self.random.randrange(2), -1, None),
            ),
            **dict.fromkeys(
                ("kafka_offset", "offset"),
                self.mostly(self.random.randrange(600, 640), None),
            ),
        }
        line = self.document(fields)
        return {
            "line_id": line_id,
            "container": "made-up",
            "shipped_at": ts + timedelta(hours=self.pick([0, 0, 5, -2])),
            "log_line": line
            and self.mostly(line, line.replace("message", "mess\\u0061ge")),
        }

    def charge_row(self, charge_id: int) -> dict:
        return {
            "charge_id": charge_id,
            "charge_kind": self.pick(["purchase", "renewal", "renewal", "Renewal"]),
            "subscription_id": self.spelling(self.subscription()),
            "customer_id": self.mostly(self.spelling(self.pick(CUSTOMER_IDS)), None),
            "plan": self.mostly(self.pick(PLANS), None, "gold"),
            "amount_usd": self.mostly(self.money(), None),
            "term_days": self.mostly(30, None, 0, -30, 365),
            "auto_renew": self.pick([None, True, False]),
            "source": self.mostly("partner", None, "Web"),
            "payment_method": self.pick([None, "card", "wallet"]),
            "attempt": self.pick([None, 0, 1, 1, 2, 3, 3, 4]),
            "succeeded": self.pick([None, True, True, False, False]),
            "charged_at": self.time(
                self.pick(["2025-01-13", "2025-01-13", "2025-01-31"]), 4
            ),
        }

    def request_row(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "request_kind": self.mostly(
                self.pick(["extend", "cancel", "refund"]), "pause"
            ),
            "agent_id": self.pick(["7", "", "équipe:2"]),
            "agent_role": self.mostly("admin", "agent", "Admin", None),
            "subscription_id": self.mostly(
                self.subscription(), None, SUBSCRIPTION_IDS[0].upper()
            ),
            "transaction_id": self.mostly(
                self.pick(TRANSACTION_IDS), None, TRANSACTION_IDS[0]
            ),
            "reason": self.mostly("other", None, "goodwill", "fraud"),
            "extend_days": self.mostly(70, None, 0, -7, 1),
            "refund_fraction": self.mostly(
                Decimal(self.pick(["0.25", "0.50", "1.00"])), None, Decimal("1.50"), 0
            ),
            "refund_eligible": self.pick([None, True, False]),
            "requested_at": self.time("2025-01-02", 4),
        }

    def staged_row(self, stage_id: int) -> dict:
        builders = {
            "customers": lambda: self.customer_row(
                self.pick(CUSTOMER_IDS + TRANSACTION_IDS[:8])
            ),
            "subscriptions": lambda: self.subscription_row(
                self.pick(SUBSCRIPTION_IDS[20:])
            ),
            "txn_ledger": lambda: self.ledger_row(self.pick(TRANSACTION_IDS[90:])),
            "lifecycle_events": lambda: self.trail_row(
                self.random.randrange(1190, 1230)
            ),
            "dlq_events": lambda: self.letter_row(self.random.randrange(140, 170)),
        }
        table = self.pick(list(builders))
        fields = builders[table]()
        for name in ("id", "customer_id", "subscription_id"):
            if isinstance(fields.get(name), str):
                fields[name] = self.spelling(fields[name])
        if self.chance(0.1):
            fields[self.pick(list(fields))] = "x" * self.pick([11, 51, 101, 256])
        fields = {
            name: value
            for name, value in fields.items()
            if self.chance(0.7 if name == "id" else 0.96)
        }
        target_table = table if self.chance(0.97) else table.title()
        return {
            "stage_id": stage_id,
            "target_table": target_table,
            "row_json": self.document(fields, faults=0.3),
        }

    def change_row(self, change_id: int) -> dict:
        if self.chance(0.5):
            table, row = "customers", self.customer_row(
                self.pick(CUSTOMER_IDS[:1] * 20 + CUSTOMER_IDS + TRANSACTION_IDS[:20])
            )
        else:
            table, row = "subscriptions", self.subscription_row(self.subscription())
        immutable_columns = (
            "id",
            "customer_id",
            "started_at",
            "created_at",
            "updated_at",
        )
        patch = {
            name: value
            for name, value in row.items()
            if self.chance(0.02 if name in immutable_columns else 0.35)
        }
        return {
            "change_id": change_id,
            "target_table": table,
            "row_id": self.spelling(row["id"]),
            "patch_json": self.document(patch, faults=0.3),
            "changed_at": self.time("2025-01-02", 2),
        }


def write_edge_case_tables(folder: Path, seed: int) -> Tables:
    generator = _RandomRowGenerator(seed)
    subscriptions = [
        generator.subscription_row(subscription_id)
        for subscription_id in SUBSCRIPTION_IDS[:24]
    ]
    subscriptions[21].update(
        status="active", plan="gold", auto_renew=False, expires_at=at("2025-01-15")
    )
    subscriptions[22]["status"], subscriptions[23]["status"] = "", "on hold/50%"
    charges = [generator.charge_row(charge_id) for charge_id in range(260)]
    for charge in charges[:40]:
        duplicate_charged_at = charge["charged_at"] + timedelta(
            hours=generator.pick([0, 1]), microseconds=generator.pick([0, 1])
        )
        charges.append(
            charge | {"charge_id": len(charges), "charged_at": duplicate_charged_at}
        )
    return write_tables(
        folder,
        customers=[
            generator.customer_row(customer_id)
            for customer_id in CUSTOMER_IDS[:6] + TRANSACTION_IDS[60:]
        ],
        subscriptions=subscriptions,
        txn_ledger=[
            generator.ledger_row(transaction_id)
            for transaction_id in TRANSACTION_IDS[:100]
        ],
        lifecycle_events=[
            generator.trail_row(row_id) for row_id in range(-30, 1200, 3)
        ],
        dlq_events=[generator.letter_row(row_id) for row_id in range(150)],
        topic_records=generator.repeated(
            [generator.record_row(offset) for offset in range(800)]
        ),
        outbox_events=generator.repeated(
            [generator.outbox_row(number) for number in range(400)]
        ),
        service_logs=generator.repeated(
            [generator.log_row(line_id) for line_id in range(600)]
        ),
        billing_charges=generator.repeated(charges),
        cs_requests=generator.repeated(
            [generator.request_row(request_id) for request_id in range(250)]
        ),
        staged_rows=[generator.staged_row(stage_id) for stage_id in range(500)],
        row_changes=generator.repeated(
            [generator.change_row(change_id) for change_id in range(250)]
        ),
    )
