"""Schemas of the five warehouse tables and their source feeds."""

from __future__ import annotations

from dataclasses import dataclass

from tenure.model.events import EVENT_FIELD_KINDS
from tenure.model.fields import DerivedDefault, Field, FieldKind
from tenure.model.lifecycle import ACTIVE, EVENT_TYPES, STATUSES

LEDGER_STATUSES = ("success", "failed", "refunded", "pending")
SETTLED_STATUSES = ("success", "refunded")

KAFKA_POSITION_COLUMNS = ("kafka_topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("arrived_at", *KAFKA_POSITION_COLUMNS)
QUEUE_ORDER = ("queued_at", "event_id")


@dataclass(frozen=True)
class Table:
    """A table definition. `key` is the primary key and `split_by` is the partition column."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    split_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """SQL type by column name. In `ddl`, only commas that separate columns may be followed by a space."""
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


@dataclass(frozen=True)
class WarehouseTable(Table):
    """A table with column constraints, unique columns and foreign keys referencing parent table IDs."""

    fields: tuple[Field, ...] = ()
    unique: tuple[str, ...] = ()
    parents: tuple[tuple[str, WarehouseTable], ...] = ()


def _warehouse_table(
    name: str,
    *fields: Field,
    unique: tuple[str, ...] = (),
    **foreign_keys: WarehouseTable,
) -> WarehouseTable:
    ddl = ", ".join(f"{field.name} {field.kind.sql_type}" for field in fields)
    return WarehouseTable(
        name,
        ddl,
        key=("id",),
        fields=fields,
        unique=("id", *unique),
        parents=tuple(foreign_keys.items()),
    )


CUSTOMERS = _warehouse_table(
    "customers",
    Field("id", FieldKind.UUID, default=DerivedDefault.FRESH_ID),
    Field("email", max_length=255),
    Field("name", nullable=True, max_length=255),
    Field("country", default="IN", nullable=True, max_length=10),
    Field("created_at", FieldKind.TIME, default=DerivedDefault.NOW),
    Field("updated_at", FieldKind.TIME, default=DerivedDefault.NOW),
    unique=("email",),
)

SUBSCRIPTIONS = _warehouse_table(
    "subscriptions",
    Field("id", FieldKind.UUID, default=DerivedDefault.FRESH_ID),
    Field("customer_id", FieldKind.UUID),
    Field("plan", max_length=50),
    Field("status", choices=STATUSES, default=ACTIVE),
    Field("started_at", FieldKind.TIME, default=DerivedDefault.NOW),
    Field("expires_at", FieldKind.TIME),
    Field("cancelled_at", FieldKind.TIME, nullable=True),
    Field("amount_usd", FieldKind.MONEY),
    Field("auto_renew", FieldKind.FLAG, default=True),
    Field("created_at", FieldKind.TIME, default=DerivedDefault.NOW),
    Field("updated_at", FieldKind.TIME, default=DerivedDefault.NOW),
    customer_id=CUSTOMERS,
)

LEDGER = _warehouse_table(
    "txn_ledger",
    Field("id", FieldKind.UUID, default=DerivedDefault.FRESH_ID),
    Field("subscription_id", FieldKind.UUID),
    Field("customer_id", FieldKind.UUID),
    Field("event_type", choices=EVENT_TYPES),
    Field("status", choices=LEDGER_STATUSES, default="success"),
    Field("amount_usd", FieldKind.MONEY, nullable=True),
    Field("idempotency_key", nullable=True, max_length=255),
    Field("kafka_offset", FieldKind.BIGINT, nullable=True),
    Field("kafka_partition", FieldKind.INT, nullable=True),
    Field("kafka_topic", nullable=True, max_length=255),
    Field("processed_at", FieldKind.TIME, default=DerivedDefault.NOW),
    Field("metadata", FieldKind.JSON, default="{}", nullable=True),
    unique=("idempotency_key",),
    subscription_id=SUBSCRIPTIONS,
    customer_id=CUSTOMERS,
)

AUDIT_TRAIL = _warehouse_table(
    "lifecycle_events",
    Field("id", FieldKind.BIGINT, default=DerivedDefault.FRESH_ID),
    Field("subscription_id", FieldKind.UUID),
    Field("customer_id", FieldKind.UUID),
    Field("event_type", choices=EVENT_TYPES),
    Field("previous_status", choices=STATUSES, nullable=True),
    Field("new_status", choices=STATUSES, nullable=True),
    Field("performed_by", default="system", nullable=True, max_length=100),
    Field("notes", nullable=True),
    Field("event_payload", FieldKind.JSON, default="{}", nullable=True),
    Field("created_at", FieldKind.TIME, default=DerivedDefault.NOW),
    subscription_id=SUBSCRIPTIONS,
    customer_id=CUSTOMERS,
)

DEAD_LETTERS = _warehouse_table(
    "dlq_events",
    Field("id", FieldKind.BIGINT, default=DerivedDefault.FRESH_ID),
    Field("source_topic", max_length=255),
    Field("event_payload", FieldKind.JSON),
    Field("error_reason", nullable=True),
    Field("retry_count", FieldKind.INT, default=0, nullable=True),
    Field("resolved", FieldKind.FLAG, default=False, nullable=True),
    Field("created_at", FieldKind.TIME, default=DerivedDefault.NOW),
)

# Listed in dependency order: parent tables come before their children.
WAREHOUSE_TABLES = (CUSTOMERS, SUBSCRIPTIONS, LEDGER, AUDIT_TRAIL, DEAD_LETTERS)

POSITION_DDL = (
    "kafka_topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp"
)
TOPIC_RECORDS = Table(
    "topic_records",
    f"record_key binary, record_value binary, {POSITION_DDL}",
    key=KAFKA_POSITION_COLUMNS,
)

EVENT_DDL = ", ".join(
    f"{name} {kind.sql_type}" for name, kind in EVENT_FIELD_KINDS.items()
)
OUTBOX = Table("outbox_events", f"{EVENT_DDL}, queued_at timestamp", key=("event_id",))

SERVICE_LOGS = Table(
    "service_logs",
    "line_id bigint, container string, shipped_at timestamp, log_line string",
    key=("line_id",),
)

CHARGES = Table(
    "billing_charges",
    "charge_id bigint, charge_kind string, subscription_id string, customer_id string, plan string, "
    "amount_usd decimal(10,2), term_days int, auto_renew boolean, source string, "
    "payment_method string, attempt int, succeeded boolean, charged_at timestamp",
    key=("charge_id",),
)

SERVICE_REQUESTS = Table(
    "cs_requests",
    "request_id bigint, request_kind string, agent_id string, agent_role string, "
    "subscription_id string, transaction_id string, reason string, extend_days int, "
    "refund_fraction decimal(3,2), refund_eligible boolean, notes string, requested_at timestamp",
    key=("request_id",),
)

STAGED_ROWS = Table(
    "staged_rows",
    "stage_id bigint, target_table string, row_json string",
    key=("stage_id",),
)

ROW_CHANGES = Table(
    "row_changes",
    "change_id bigint, target_table string, row_id string, patch_json string, changed_at timestamp",
    key=("change_id",),
)

FEEDS = (
    TOPIC_RECORDS,
    OUTBOX,
    SERVICE_LOGS,
    CHARGES,
    SERVICE_REQUESTS,
    STAGED_ROWS,
    ROW_CHANGES,
)
