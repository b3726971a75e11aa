"""Inspection of raw records: envelopes, validation errors and schema drift.

The input may contain duplicates. Deduplication is applied to the results, which are much smaller,
to avoid shuffling the log itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tenure.functions.business import dead_letter_topic, event_topic
from tenure.functions.json_values import ENTRIES_SQL, is_string_sql, with_json_fields
from tenure.functions.literals import list_sql
from tenure.model.events import ENVELOPE_COLUMNS
from tenure.model.fields import FieldKind
from tenure.model.lifecycle import EVENT_TYPES
from tenure.model.tables import ARRIVAL_ORDER, KAFKA_POSITION_COLUMNS
from tenure.operators.messages import (
    allowed_names_sql,
    inspect_records,
    is_valid,
    parse_records,
    record_type_sql,
)
from tenure.operators.suspects import prefilter_invalid_records

WHOLE_RECORD = "record"

_IN_ENVELOPE = f"field IN ({list_sql([WHOLE_RECORD, *ENVELOPE_COLUMNS])})"


def peek_envelope(records_df: DataFrame) -> DataFrame:
    """Return each record's raw envelope fields, with the target and dead-letter topics for its event type."""
    parsed_df = with_json_fields(
        parse_records(records_df), dict.fromkeys(ENVELOPE_COLUMNS, FieldKind.TEXT)
    )
    envelopes_df = parsed_df.selectExpr(
        *KAFKA_POSITION_COLUMNS, *ENVELOPE_COLUMNS
    ).distinct()
    return envelopes_df.withColumns(
        {"route_topic": event_topic(), "dlq_topic": dead_letter_topic(event_topic())}
    )


def field_errors(records_df: DataFrame) -> DataFrame:
    """Return one row per invalid field of each record, or one for the whole record if it cannot be parsed.

    The error code is not_utf8, not_object, missing, null, type (an envelope field that is not a string),
    value, or exceeds (a refund greater than its charge).
    """
    errors = f"""concat(
        IF(unparsed IS NULL, array(), array(struct('{WHOLE_RECORD}' AS field, unparsed AS code))),
        transform(missing, name -> struct(name AS field, 'missing' AS code)),
        transform(refused, name -> struct(name AS field, string(NULL) AS code)),
        IF(exceeds, array(struct('refund_amount' AS field, 'exceeds' AS code)), array()))"""
    rejection_code = f"""CASE
        WHEN is_variant_null(entries[field]) THEN 'null'
        WHEN {_IN_ENVELOPE} AND NOT {is_string_sql("entries[field]")} THEN 'type'
        ELSE 'value' END"""
    return (
        inspect_records(prefilter_invalid_records(records_df))
        .filter(~is_valid())
        .selectExpr(
            *KAFKA_POSITION_COLUMNS,
            "event_type",
            f"{ENTRIES_SQL} AS entries",
            f"inline({errors})",
        )
        .selectExpr(
            *KAFKA_POSITION_COLUMNS,
            "event_type",
            "field",
            f"coalesce(code, {rejection_code}) AS code",
        )
        .distinct()
    )


def envelope_errors(records_df: DataFrame) -> DataFrame:
    return field_errors(records_df).filter(_IN_ENVELOPE).drop("event_type")


def payload_errors(records_df: DataFrame) -> DataFrame:
    return field_errors(records_df).filter(f"NOT {_IN_ENVELOPE}")


def schema_drift(records_df: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival time of each unexpected field, by event type."""
    parsed_df = with_json_fields(
        parse_records(prefilter_invalid_records(records_df)),
        {"event_type": FieldKind.TEXT},
    )
    unexpected_fields = f"array_except(map_keys({ENTRIES_SQL}), {allowed_names_sql()})"
    drift_fields = (
        f"IF(event_type IN ({list_sql(EVENT_TYPES)}), {unexpected_fields}, NULL)"
    )
    return (
        parsed_df.withColumn("event_type", expr(record_type_sql()))
        .selectExpr(*ARRIVAL_ORDER, "event_type", f"explode({drift_fields}) AS field")
        .distinct()
        .groupBy("event_type", "field")
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
