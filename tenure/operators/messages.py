"""Event message decoding, validation, defaulting and encoding.

Raw records and typed rows are validated with the same rules. Both produce the wide event table,
with the validation result in the columns below. Invalid messages stay as rows and never fail a job.

    missing       required fields that are absent
    refused       fields of the event type that are null, of the wrong kind or not an allowed value
    unexpected    fields that the event type does not define
    exceeds       whether a refund is larger than its original charge
    error_reason  all of the above as text; null if and only if the message is valid
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, to_json

from tenure.functions.business import event_topic
from tenure.functions.identifiers import (
    daily_idempotency_key_sql,
    normalize_uuid_sql,
    deterministic_uuid_sql,
)
from tenure.functions.json_values import (
    ENTRIES_SQL,
    OBJECT_COLUMN,
    pushdown_barrier_sql,
    is_absent_sql,
    with_json_fields,
    with_json_object,
)
from tenure.functions.literals import case_sql, list_sql, literal_sql
from tenure.functions.utc import JSON_TIME_OPTIONS
from tenure.model.events import (
    ENVELOPE_FIELDS,
    EVENT_COLUMNS,
    EVENT_FIELD_KINDS,
    EVENT_TOPICS,
    PAYLOAD_FIELDS,
    get_payload_definitions,
)
from tenure.model.fields import DerivedDefault, Field, FieldKind
from tenure.model.lifecycle import EVENT_TYPES, REFUND
from tenure.model.tables import KAFKA_POSITION_COLUMNS
from tenure.operators.skew import repartition_for_cores

ERROR_COLUMNS = ("missing", "refused", "unexpected", "exceeds")
NOT_UTF8 = "not_utf8"
NOT_OBJECT = "not_object"

# Field names by event type. If a message has no known type, only its envelope is validated.
_FIELDS = {None: ENVELOPE_FIELDS} | {
    event_type: ENVELOPE_FIELDS + fields
    for event_type, fields in PAYLOAD_FIELDS.items()
}
_ALLOWED = {
    event_type: [field.name for field in fields]
    for event_type, fields in _FIELDS.items()
}
_REQUIRED = {
    event_type: [field.name for field in fields if field.required]
    for event_type, fields in _FIELDS.items()
}
_BITS = {name: 1 << position for position, name in enumerate(EVENT_COLUMNS)}

_UNTYPED = f"event_type IS NULL AND {is_absent_sql('event_type')}"
_WRITABLE_TIMES = (
    "TIMESTAMP'0001-01-01 00:00:00Z' AND TIMESTAMP'9999-12-31 23:59:59.999999Z'"
)


def is_valid() -> Column:
    return expr("error_reason IS NULL")


def filter_event_topics(records: DataFrame) -> DataFrame:
    """Keep records from event topics, excluding the dead-letter and audit topics."""
    return records.filter(f"kafka_topic IN ({list_sql(EVENT_TOPICS)})")


def parse_records(records: DataFrame) -> DataFrame:
    """Add a column with the JSON object parsed from `record_value`."""
    return with_json_object(
        repartition_for_cores(records), "try_validate_utf8(string(record_value))"
    )


def record_type_sql() -> str:
    """Return SQL for a parsed record's extracted `event_type`, inferred from the topic if absent."""
    return f"IF({_UNTYPED}, {literal_sql(dict(zip(EVENT_TOPICS, EVENT_TYPES)))}[kafka_topic], event_type)"


def allowed_names_sql() -> str:
    """Return SQL for the field names allowed for the row's `event_type`."""
    return _per_type_sql(_ALLOWED)


def inspect_records(
    records: DataFrame, identity: Iterable[str] = KAFKA_POSITION_COLUMNS
) -> DataFrame:
    """Decode and validate raw records, keeping the parsed object and the detailed error columns.

    If absent, the type is inferred from the topic, the time defaults to the arrival time, and the
    event id to a hash of the `identity` columns. `unparsed` gives the reason a record has no JSON object.
    """
    invalid_utf8 = "NOT is_valid_utf8(string(record_value))"
    parsed = _with_sql_columns(
        with_json_fields(parse_records(records), EVENT_FIELD_KINDS),
        event_type=record_type_sql(),
        supplied=f"concat(map_keys({ENTRIES_SQL}), IF({_UNTYPED}, array('event_type'), array()))",
        unparsed=f"IF({OBJECT_COLUMN} IS NULL, IF({invalid_utf8}, '{NOT_UTF8}', '{NOT_OBJECT}'), NULL)",
    )
    fresh_id = deterministic_uuid_sql("record", *identity)
    return _fill_defaults(
        _with_validation_result(parsed, "concat('record: ', unparsed)"),
        fresh_id,
        now="arrived_at",
    )


def decode_records(
    records: DataFrame, identity: Iterable[str] = KAFKA_POSITION_COLUMNS
) -> DataFrame:
    """Decode raw records, adding the event columns and `error_reason`."""
    return inspect_records(records, identity).drop(
        OBJECT_COLUMN, "unparsed", *ERROR_COLUMNS
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Validate typed events, treating a null or omitted column as an absent field.

    Normalises ids, fills defaults and adds `error_reason`, preserving any existing reason.
    Rows must already have `event_id`, `event_type` and `occurred_at`.
    """
    columns = set(events.columns)
    names = ", ".join(
        f"IF({name} IS NULL, NULL, '{name}')"
        for name in EVENT_COLUMNS
        if name in columns
    )
    supplied = f"array_compact(array({names}))"
    checked_exprs = {
        name: (
            _checked_sql(name, kind)
            if name in columns
            else f"CAST(NULL AS {kind.sql_type})"
        )
        for name, kind in EVENT_FIELD_KINDS.items()
    }
    upstream_error = "error_reason" if "error_reason" in columns else "string(NULL)"
    normalized = _with_sql_columns(
        events, **checked_exprs, supplied=supplied, earlier_reason=upstream_error
    ).drop("error_reason")
    validated = _fill_defaults(
        _with_validation_result(normalized, "earlier_reason"),
        fresh_id="NULL",
        now="NULL",
    )
    return validated.drop("earlier_reason", *ERROR_COLUMNS)


def merge_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union feeds of different event types into one wide table."""
    return reduce(
        lambda merged, feed: merged.unionByName(feed, allowMissingColumns=True), feeds
    )


def event_json() -> Column:
    """Serialise a valid event to JSON. Amounts are strings so that consumers do not parse them as floats."""
    fields = (
        f"string({name}) AS {name}" if kind is FieldKind.AMOUNT else name
        for name, kind in EVENT_FIELD_KINDS.items()
    )
    return to_json(
        expr(f"struct({', '.join(fields)})"),
        {**JSON_TIME_OPTIONS, "ignoreNullFields": "true"},
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Add the Kafka topic, record key and record value for each valid event."""
    return events.withColumns(
        {
            "kafka_topic": event_topic(),
            "record_key": col("subscription_id").cast("binary"),
            "record_value": event_json().cast("binary"),
        }
    )


def with_payload(audit_trail: DataFrame, *names: str) -> DataFrame:
    """Extract `event_payload` fields from audit rows, using the schema of each row's `event_type`.

    A field is null if it cannot be parsed or is defined only for other event types.
    """
    parsed = with_json_object(repartition_for_cores(audit_trail), "event_payload")
    extracted = with_json_fields(
        parsed, {name: EVENT_FIELD_KINDS[name] for name in names}
    )

    def field_value_sql(field: Field) -> str:
        if field.default is None:
            return _enum_value_sql(field)
        return f"IF({is_absent_sql(field.name)}, {literal_sql(field.default)}, {_enum_value_sql(field)})"

    return _with_sql_columns(
        extracted, **{name: _by_type_sql(name, field_value_sql) for name in names}
    ).drop(OBJECT_COLUMN)


def _with_validation_result(events: DataFrame, upstream_error: str) -> DataFrame:
    """Add the validation columns. Expects the event columns (null if unparseable) and `supplied` field names."""
    enum_exprs = {
        field.name: _enum_value_sql(field) for field in ENVELOPE_FIELDS if field.choices
    }
    for name in EVENT_COLUMNS:
        if choices := {
            event_type: field.choices
            for event_type, field in get_payload_definitions(name).items()
            if field.choices
        }:
            enum_exprs[name] = (
                f"IF(array_contains({literal_sql(choices)}[event_type], {name}), {name}, NULL)"
            )

    # Fast path: most messages pass a cheap bitmask check. Invalid fields are listed only for the rest.
    readable_mask = " | ".join(
        f"IF({name} IS NULL, 0, {bit})" for name, bit in _BITS.items()
    )
    prechecked = _with_sql_columns(
        _with_sql_columns(events, **enum_exprs), readable=readable_mask
    ).selectExpr(
        "*",
        f"(~readable & {_per_type_sql(_REQUIRED, _field_bitmask)}) = 0 "
        f"AND bit_count(readable & {_per_type_sql(_ALLOWED, _field_bitmask)}) = size(supplied) AS sound",
    )
    is_allowed = f"array_contains({allowed_names_sql()}, _name)"
    is_unreadable = f"(readable & {literal_sql(_BITS)}[_name]) = 0"

    def invalid_fields_sql(names: str, predicate: str) -> str:
        return f"IF(sound OR supplied IS NULL, array(), filter({names}, _name -> {predicate}))"

    validated = _with_sql_columns(
        prechecked,
        missing=invalid_fields_sql(
            _per_type_sql(_REQUIRED), "NOT array_contains(supplied, _name)"
        ),
        refused=invalid_fields_sql("supplied", f"{is_allowed} AND {is_unreadable}"),
        unexpected=invalid_fields_sql(
            "supplied", f"event_type IS NOT NULL AND NOT {is_allowed}"
        ),
        exceeds=f"(event_type = '{REFUND}' AND refund_amount > original_amount) IS TRUE",
    )
    error_exprs = [
        f"IF(size({column}) > 0, concat('{label}: ', concat_ws(', ', {column})), NULL)"
        for column, label in (
            ("missing", "missing"),
            ("refused", "bad value"),
            ("unexpected", "unexpected"),
        )
    ]
    error_exprs.append("IF(exceeds, 'refund_amount exceeds original_amount', NULL)")
    valid_sql = f"sound AND NOT exceeds AND {upstream_error} IS NULL"
    reason_sql = pushdown_barrier_sql(
        f"IF({valid_sql}, NULL, concat_ws('; ', {upstream_error}, {', '.join(error_exprs)}))"
    )
    return validated.selectExpr(
        "* EXCEPT (supplied, readable, sound)", f"{reason_sql} AS error_reason"
    )


def _fill_defaults(validated: DataFrame, fresh_id: str, now: str) -> DataFrame:
    """Replace nulls with field defaults, where defined. In a valid message, null always means absent."""
    derived_defaults = {
        DerivedDefault.FRESH_ID: fresh_id,
        DerivedDefault.TOPIC_TYPE: "NULL",
        DerivedDefault.NOW: now,
        DerivedDefault.DAY_KEY: daily_idempotency_key_sql(
            f"coalesce(occurred_at, {now})"
        ),
    }
    defaults = {
        field.name: derived_defaults.get(field.default) or literal_sql(field.default)
        for field in ENVELOPE_FIELDS
        if not field.required
    }
    for name in EVENT_COLUMNS:
        if not all(field.required for field in get_payload_definitions(name).values()):
            defaults[name] = _by_type_sql(
                name, lambda field: literal_sql(field.default)
            )
    return _with_sql_columns(
        validated,
        **{name: f"coalesce({name}, {default})" for name, default in defaults.items()},
    )


def _checked_sql(name: str, kind: FieldKind) -> str:
    """Return SQL for a typed column that nulls out values that are invalid for its kind."""
    if kind is FieldKind.UUID:
        return normalize_uuid_sql(name)
    if kind in (FieldKind.AMOUNT, FieldKind.COUNT):
        return f"IF({name} > 0, try_cast({name} AS {kind.sql_type}), NULL)"
    if kind is FieldKind.TIME:
        return f"IF({name} BETWEEN {_WRITABLE_TIMES}, {name}, NULL)"
    return name


def _enum_value_sql(field: Field) -> str:
    if not field.choices:
        return field.name
    return f"IF(array_contains({literal_sql(field.choices)}, {field.name}), {field.name}, NULL)"


def _by_type_sql(name: str, build_sql: Callable[[Field], str]) -> str:
    """Return a CASE on `event_type` that applies `build_sql` to each type's definition of a payload field."""
    definitions = get_payload_definitions(name).items()
    return case_sql(
        "event_type",
        {event_type: build_sql(field) for event_type, field in definitions},
    )


def _per_type_sql(
    names: dict[str | None, list[str]], transform: Callable[[list[str]], object] = list
) -> str:
    """Return SQL that looks up the field names for the row's event type, with `transform` applied."""
    by_type = {event_type: transform(names[event_type]) for event_type in EVENT_TYPES}
    return f"coalesce({literal_sql(by_type)}[event_type], {literal_sql(transform(names[None]))})"


def _field_bitmask(names: Iterable[str]) -> int:
    return sum(_BITS[name] for name in names)


def _with_sql_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns like `withColumns`, from SQL strings evaluated against the input columns."""
    columns = {name: f"`{name}`" for name in df.columns} | expressions
    return df.selectExpr(*(f"{sql} AS `{name}`" for name, sql in columns.items()))
