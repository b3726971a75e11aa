"""Reference implementations of the jobs that load staged rows and apply row changes."""

from collections import Counter
from copy import copy
from types import SimpleNamespace

from tests.brute_force import rules
from tests.brute_force.rules import (
    STATUSES,
    TYPES,
    bigint,
    flag,
    integer,
    money,
    text,
    time,
    uuid,
)
from tests.tables import ANY, at


def _column_spec(read, null=False, default=False, limit=None, choices=None):
    return SimpleNamespace(
        read=read, null=null, optional=null or default, limit=limit, choices=choices
    )


_JSON_COLUMN = _column_spec(lambda value: value, null=True)
_TIMESTAMP_COLUMN = _column_spec(time, default=True)
_FOREIGN_KEY_COLUMNS = {
    "subscription_id": _column_spec(uuid),
    "customer_id": _column_spec(uuid),
}
_COLUMNS = {
    "customers": {
        "id": _column_spec(uuid, default=True),
        "email": _column_spec(text, limit=255),
        "name": _column_spec(text, null=True, limit=255),
        "country": _column_spec(text, null=True, limit=10),
        "created_at": _TIMESTAMP_COLUMN,
        "updated_at": _TIMESTAMP_COLUMN,
    },
    "subscriptions": {
        "id": _column_spec(uuid, default=True),
        "customer_id": _column_spec(uuid),
        "plan": _column_spec(text, limit=50),
        "status": _column_spec(text, default=True, choices=STATUSES),
        "started_at": _TIMESTAMP_COLUMN,
        "expires_at": _column_spec(time),
        "cancelled_at": _column_spec(time, null=True),
        "amount_usd": _column_spec(money),
        "auto_renew": _column_spec(flag, default=True),
        "created_at": _TIMESTAMP_COLUMN,
        "updated_at": _TIMESTAMP_COLUMN,
    },
    "txn_ledger": {
        "id": _column_spec(uuid, default=True),
        **_FOREIGN_KEY_COLUMNS,
        "event_type": _column_spec(text, choices=TYPES),
        "status": _column_spec(
            text, default=True, choices=["success", "failed", "refunded", "pending"]
        ),
        "amount_usd": _column_spec(money, null=True),
        "idempotency_key": _column_spec(text, null=True, limit=255),
        "kafka_offset": _column_spec(bigint, null=True),
        "kafka_partition": _column_spec(integer, null=True),
        "kafka_topic": _column_spec(text, null=True, limit=255),
        "processed_at": _TIMESTAMP_COLUMN,
        "metadata": _JSON_COLUMN,
    },
    "lifecycle_events": {
        "id": _column_spec(bigint, default=True),
        **_FOREIGN_KEY_COLUMNS,
        "event_type": _column_spec(text, choices=TYPES),
        "previous_status": _column_spec(text, null=True, choices=STATUSES),
        "new_status": _column_spec(text, null=True, choices=STATUSES),
        "performed_by": _column_spec(text, null=True, limit=100),
        "notes": _column_spec(text, null=True),
        "event_payload": _JSON_COLUMN,
        "created_at": _TIMESTAMP_COLUMN,
    },
    "dlq_events": {
        "id": _column_spec(bigint, default=True),
        "source_topic": _column_spec(text, limit=255),
        "event_payload": _column_spec(lambda value: value),
        "error_reason": _column_spec(text, null=True),
        "retry_count": _column_spec(integer, null=True),
        "resolved": _column_spec(flag, null=True),
        "created_at": _TIMESTAMP_COLUMN,
    },
}


def _violated_constraint(column, value):
    if column is None:
        return "unknown_column"
    if value is None:
        return None if column.null else "not_null"
    if column.read(value) is None:
        return (
            "range"
            if column.read is money and rules.number(value) is not None
            else "type"
        )
    if column.choices and value not in column.choices:
        return "enum"
    return "length" if column.limit and len(value) > column.limit else None


def _violations(row):
    columns = _COLUMNS.get(row.target_table)
    fields = rules.parse_object(row.row_json)
    if columns is None or fields is None:
        return {"*": "unknown_table" if columns is None else "not_object"}
    violations = {
        name: "not_null" for name, column in columns.items() if not column.optional
    }
    violations |= {
        name: _violated_constraint(columns.get(name), value)
        for name, value in fields.items()
    }
    return {name: rule for name, rule in violations.items() if rule}


def _unique_key_columns(table):
    return [
        name
        for name in ("id", "email", "idempotency_key")
        if name in _COLUMNS.get(table, {})
    ]


def _staged_keys(row):
    table = row.target_table
    fields = rules.parse_object(row.row_json) or {}
    values = {
        name: _COLUMNS[table][name].read(fields.get(name))
        for name in _unique_key_columns(table)
    }
    return [
        (table, name, str(value)) for name, value in values.items() if value is not None
    ]


def _stored_keys(tables):
    return [
        (table, name, str(getattr(row, name)))
        for table in _COLUMNS
        for row in getattr(tables, table)
        for name in _unique_key_columns(table)
        if getattr(row, name) is not None
    ]


def _accepted_changes(tables, table, editable_columns):
    """Return the latest value of each changed column by row id, skipping invalid patches."""
    columns = {name: _COLUMNS[table][name] for name in editable_columns.split()}
    values = {}
    for change in sorted(
        tables.row_changes, key=lambda row: (row.changed_at, row.change_id)
    ):
        patch = rules.parse_object(change.patch_json)
        if change.target_table == table and patch is not None:
            if not any(
                _violated_constraint(columns.get(name), value)
                for name, value in patch.items()
            ):
                values.setdefault(change.row_id, {}).update(
                    {k: columns[k].read(v) for k, v in patch.items()}
                )
    return values


def _apply_changes(rows, changes):
    for row in map(copy, rows):
        if row.id in changes:
            vars(row).update(changes[row.id], updated_at=at("2025-02-01"))
        yield tuple(vars(row).values())


def check_column_constraints(tables):
    for row in tables.staged_rows:
        yield from (
            (row.stage_id, row.target_table, *violation)
            for violation in _violations(row).items()
        )


def check_unique_keys(tables):
    stored = Counter(_stored_keys(tables))
    staged = Counter(key for row in tables.staged_rows for key in _staged_keys(row))
    return [
        (*key, stored[key], staged[key])
        for key, row_count in (stored + staged).items()
        if row_count > 1
    ]


def load_tables(tables):
    loaded_keys = set(_stored_keys(tables))
    seen_keys = set(loaded_keys)
    load_order = {table: index for index, table in enumerate(_COLUMNS)}
    for row in sorted(
        tables.staged_rows,
        key=lambda row: (load_order.get(row.target_table, -1), row.stage_id),
    ):
        fields, keys = rules.parse_object(row.row_json), _staged_keys(row)
        parents = {"customer_id": "customers", "subscription_id": "subscriptions"}
        if _violations(row):
            outcome = "bad_row"
        elif any(
            (parents[name], "id", uuid(fields[name])) not in loaded_keys
            for name in parents
            if name in fields
        ):
            outcome = "orphan"
        else:
            outcome = "duplicate" if seen_keys.intersection(keys) else "loaded"
            seen_keys.update(keys)
            loaded_keys.update(keys if outcome == "loaded" else [])
        yield row.stage_id, row.target_table, outcome


def apply_table_defaults(tables):
    defaults = {"id": ANY, "status": "active", "auto_renew": True}
    defaults |= dict.fromkeys(
        ("started_at", "created_at", "updated_at"), at("2025-01-02")
    )
    for row in tables.staged_rows:
        fields = rules.parse_object(row.row_json)
        if row.target_table == "subscriptions" and fields is not None:
            columns = _COLUMNS["subscriptions"].items()
            yield row.stage_id, *(
                c.read(fields[name]) if name in fields else defaults.get(name)
                for name, c in columns
            )


def update_subscriptions(tables):
    editable_columns = "plan status expires_at cancelled_at auto_renew amount_usd"
    return _apply_changes(
        tables.subscriptions,
        _accepted_changes(tables, "subscriptions", editable_columns),
    )


def upsert_customers(tables):
    changes = _accepted_changes(tables, "customers", "email name country")
    existing_ids = {row.id for row in tables.customers}
    inserted = [
        SimpleNamespace(
            id=row_id,
            email=None,
            name=None,
            country="IN",
            created_at=at("2025-02-01"),
            updated_at=None,
        )
        for row_id, values in changes.items()
        if row_id not in existing_ids and "email" in values
    ]
    return _apply_changes([*tables.customers, *inserted], changes)
