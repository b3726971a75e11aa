"""A cheap regex prefilter for jobs that need only invalid records.

Producers write nearly every message in canonical form: all fields, in their declared order and
standard format. One regular expression can confirm that such a message is valid, at a fraction of
the cost of decoding it. Non-matching records, valid or not, go through full validation.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenure.model.events import ENVELOPE_FIELDS, PAYLOAD_FIELDS
from tenure.model.fields import Field, FieldKind
from tenure.model.lifecycle import REFUND

_DAY_OF_ANY_YEAR = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_CANONICAL_PATTERNS = {
    FieldKind.TEXT: r'"[\w .:/-]*+"',
    FieldKind.UUID: r'"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"',
    FieldKind.TIME: rf'"2\d{{3}}-{_DAY_OF_ANY_YEAR}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?(?:Z|\+00:00)"',
    FieldKind.AMOUNT: r'"[1-9]\d{0,7}\.\d\d"',
    FieldKind.COUNT: r"[1-9]\d{0,8}",
    FieldKind.FLAG: "(?:true|false)",
}


def prefilter_invalid_records(records: DataFrame) -> DataFrame:
    """Return a superset of the invalid records. Refunds are always kept, as a regex cannot compare amounts."""
    canonical_pattern = "|".join(
        _message_pattern(event_type)
        for event_type in PAYLOAD_FIELDS
        if event_type != REFUND
    )
    text = col("record_value").cast("string")
    return records.filter(
        text.isNull() | ~text.rlike(rf"\A\{{(?:{canonical_pattern})\}}\z")
    )


def _message_pattern(event_type: str) -> str:
    envelope = (
        replace(field, choices=(event_type,)) if field.name == "event_type" else field
        for field in ENVELOPE_FIELDS
    )
    return ", ?".join(map(_field_pattern, (*envelope, *PAYLOAD_FIELDS[event_type])))


def _field_pattern(field: Field) -> str:
    value_pattern = (
        f'"(?:{"|".join(field.choices)})"'
        if field.choices
        else _CANONICAL_PATTERNS[field.kind]
    )
    return f'"{field.name}": ?{value_pattern}'
