"""UUIDs and idempotency keys. All are deterministic, so a retried task produces the same rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenure.functions.literals import literal_sql
from tenure.functions.utc import day_sql

_CANONICAL_UUID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
_HEX_DIGITS_PATTERN = r"-*+(?:[0-9a-fA-F]-*+){32}"
_LENIENT_UUID_PATTERN = rf"\A(?:urn:uuid:)?(?:{_HEX_DIGITS_PATTERN}|\{{(?:urn:uuid:)?{_HEX_DIGITS_PATTERN}\}})\z"


def normalize_uuid_sql(text: str) -> str:
    """Normalize a UUID (any case, hyphenation, braces or URN prefix) to lowercase 8-4-4-4-12; null if invalid."""
    digits = f"translate(replace({text}, 'urn:uuid:', ''), 'ABCDEF-{{}}', 'abcdef')"
    hyphenated = f"regexp_replace({digits}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})', '$1-$2-$3-$4-$5')"
    return (
        f"CASE WHEN {text} RLIKE r'{_CANONICAL_UUID_PATTERN}' THEN {text} "
        f"WHEN {text} RLIKE r'{_LENIENT_UUID_PATTERN}' THEN {hyphenated} END"
    )


def deterministic_uuid_sql(namespace: str, *exprs: str) -> str:
    """Build SQL for a version 8 UUID derived from a hash of `namespace` and `exprs`."""
    hash_inputs = ", ".join(
        [literal_sql(namespace), *(f"string({expr})" for expr in exprs)]
    )
    pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return f"regexp_replace(sha2(concat_ws('|', {hash_inputs}), 256), '{pattern}', '$1-$2-8$3-8$4-$5')"


def deterministic_uuid(namespace: str, *exprs: str) -> Column:
    return F.expr(deterministic_uuid_sql(namespace, *exprs))


def daily_idempotency_key_sql(occurred_at: str = "occurred_at") -> str:
    return f"sha2(concat(subscription_id, '|', event_type, '|', string({day_sql(occurred_at)})), 256)"


def daily_idempotency_key() -> Column:
    """Return the standard idempotency key, unique per subscription, event type and UTC day."""
    return F.expr(daily_idempotency_key_sql())


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of `columns` that, unlike plain `xxhash64`, accounts for which are null."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )
