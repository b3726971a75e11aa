"""Tests for parsing JSON values by field kind, and for row-level rules."""

import json
from datetime import date
from decimal import Decimal
from itertools import product
from uuid import UUID

import pytest

from tenure.functions import business, utc
from tenure.functions.identifiers import daily_idempotency_key, deterministic_uuid
from tenure.functions.json_values import (
    OBJECT_COLUMN,
    with_json_fields,
    with_json_object,
)
from tenure.model.fields import FieldKind
from tenure.operators.suspects import prefilter_invalid_records
from tests.brute_force import rules
from tests.odd_tables import INVALID_MESSAGES, EDGE_CASE_VALUES, JSON_WRAPPERS
from tests.rows import event
from tests.tables import assert_same_rows, at, collect_rows

ID = "0123abcd-4567-89ef-0123-456789abcdef"


def read(spark, kind, json_literals):
    """Parse each JSON literal as the given field kind and return the values in input order."""
    documents = [
        (index, f'{{"value": {literal}}}')
        for index, literal in enumerate(json_literals)
    ]
    parsed_df = with_json_object(
        spark.createDataFrame(documents, "place int, text string"), "text"
    )
    return [
        value
        for _, value in sorted(
            collect_rows(with_json_fields(parsed_df, {"value": kind}), "place", "value")
        )
    ]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            FieldKind.TEXT,
            {
                '""': "",
                '"a\\n\\u00e9"': "a\né",
                "7": None,
                "true": None,
                '["a"]': None,
                "null": None,
            },
        ),
        (
            FieldKind.AMOUNT,
            {
                '"0.01"': Decimal("0.01"),
                '"9.990"': Decimal("9.99"),
                "1e2": 100,
                "9.999": None,
                "0": None,
            },
        ),
        (
            FieldKind.MONEY,
            {
                "1.005": Decimal("1.01"),
                '"-1.005"': Decimal("-1.01"),
                "99999999.995": None,
                '"1e2"': None,
            },
        ),
        (
            FieldKind.COUNT,
            {
                "1": 1,
                '"2"': 2,
                "3.0": 3,
                "0": None,
                "1.5": None,
                "2147483648": None,
                "true": None,
            },
        ),
        (
            FieldKind.BIGINT,
            {
                "9223372036854775807": 2**63 - 1,
                "-9223372036854775808": -(2**63),
                "1e19": None,
            },
        ),
        (
            FieldKind.FLAG,
            {
                "true": True,
                "0": False,
                '"OFF"': False,
                '"y"': True,
                "2": None,
                '""': None,
            },
        ),
        (
            FieldKind.TIME,
            {
                '"2024-02-29"': at("2024-02-29"),
                '"2025-03-09 02:30"': at("2025-03-09 02:30"),
                '"2025-01-01T00:00+05:30"': at("2024-12-31 18:30"),
                '"2025-01-01T00:00:00.000001Z"': at("2025-01-01 00:00:00.000001"),
                '"2025-02-29"': None,
                '"2025"': None,
                "1735689600": None,
            },
        ),
    ],
)
def test_parses_known_values(spark, kind, cases):
    assert dict(zip(cases, read(spark, kind, cases))) == cases


@pytest.mark.parametrize(
    ("kind", "reader"),
    [
        (FieldKind.TEXT, rules.text),
        (FieldKind.UUID, rules.uuid),
        (FieldKind.TIME, rules.time),
        (FieldKind.MONEY, rules.money),
        (FieldKind.AMOUNT, rules.amount),
        (FieldKind.INT, rules.integer),
        (FieldKind.BIGINT, rules.bigint),
        (FieldKind.COUNT, rules.count),
        (FieldKind.FLAG, rules.flag),
    ],
)
def test_edge_case_values_match_reference(spark, kind, reader):
    expected = [
        reader(rules.parse_object(f'{{"value": {text}}}')["value"])
        for text in EDGE_CASE_VALUES
    ]
    assert dict(zip(EDGE_CASE_VALUES, read(spark, kind, EDGE_CASE_VALUES))) == dict(
        zip(EDGE_CASE_VALUES, expected)
    )


def test_normalizes_valid_uuids_and_rejects_malformed_ones(spark):
    valid_ids = [
        ID,
        ID.upper(),
        ID.replace("-", ""),
        "-".join(ID),
        f"{{{ID}}}",
        f"urn:uuid:{ID}",
    ]
    invalid_ids = [
        ID[:-1],
        f"{ID}0",
        f"{ID}\n",
        f" {ID}",
        f"{{{ID}",
        ID.replace("a", "g"),
        "",
    ]
    values = read(spark, FieldKind.UUID, map(json.dumps, valid_ids + invalid_ids))
    assert values == [ID] * len(valid_ids) + [None] * len(invalid_ids)


def test_with_json_object_requires_exactly_one_object(spark):
    texts = [
        *(wrapper % json.dumps({"a": "x" * 50}) for wrapper in JSON_WRAPPERS),
        *INVALID_MESSAGES,
    ]
    parsed_df = with_json_object(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    expected = [(text, rules.parse_object(text) is not None) for text in texts]
    assert_same_rows(
        collect_rows(parsed_df, "text", f"{OBJECT_COLUMN} IS NOT NULL"), expected
    )


def test_prefilter_accepts_typical_messages_and_flags_all_invalid_ones(spark):
    near_misses = [
        '"0.00"',
        '"100000000.00"',
        '"9.9"',
        "01",
        '"a\\"',
        '"a"b"',
        f'"{ID[:-1]}"',
        '"renewal"',
        '"fraud"',
    ]
    near_misses += [
        f'"2025-{month:02}-{day:02}T00:00:00Z"'
        for month in range(14)
        for day in (0, 28, 29, 30, 31, 32)
    ]
    typical, mutated = [], []
    for event_type, payload in rules.PAYLOADS.items():
        defaults = {"event_version": "1.0", "idempotency_key": "key"} | {
            n: v for (_, n), v in rules.DEFAULTS.items()
        }
        values = {
            name: (defaults | event(event_type))[name]
            for name in rules.ENVELOPE | payload
        }
        fields = {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in values.items()
        }
        typical.append(json.dumps(fields, default=str))
        mutated += [wrapper % typical[-1] for wrapper in JSON_WRAPPERS]
        for name, value in product(fields, EDGE_CASE_VALUES + near_misses):
            mutated.append(
                json.dumps(fields | {name: "?"}, default=str).replace('"?"', value)
            )

    df = spark.createDataFrame(
        [(text.encode(),) for text in typical + mutated], "record_value binary"
    )
    accepted = {*typical, *mutated} - {
        value.decode() for (value,) in collect_rows(prefilter_invalid_records(df))
    }
    assert len(accepted.intersection(typical)) == 5
    assert all(rules.parse_message(rules.parse_object(text)).valid for text in accepted)


def test_exactly_seventeen_status_transitions_are_valid(spark):
    pairs = list(product([None, *rules.STATUSES, "Active"], [*rules.TYPES, "pause"]))
    pairs_df = spark.createDataFrame(pairs, "status string, event_type string")
    transitions = collect_rows(
        pairs_df.withColumn("target", business.next_status("status"))
    )
    assert_same_rows(transitions, [(*pair, rules.next_status(*pair)) for pair in pairs])
    assert sum(target is not None for *_, target in transitions) == 17


def test_day_boundaries_use_utc_regardless_of_session_time_zone(spark):
    times = [
        at("2025-03-10 00:00"),
        at("2025-03-09 23:59:59.999999"),
        at("1969-12-31 23:59:59.999999"),
    ]
    events_df = spark.createDataFrame(
        [(time,) for time in times], "occurred_at timestamp"
    ).selectExpr("*", "'s' AS subscription_id", "'renewal' AS event_type")
    derived_df = events_df.select(
        utc.day("occurred_at"), utc.week_start("occurred_at"), daily_idempotency_key()
    )
    mondays = [date(2025, 3, 10), date(2025, 3, 3), date(1969, 12, 29)]
    expected = [
        (time.date(), monday, rules.day_key("s", "renewal", time))
        for time, monday in zip(times, mondays)
    ]
    assert_same_rows(derived_df, expected)


def test_add_days_uses_24_hour_days_across_dst_transition(spark):
    start_df = spark.range(1).select(
        utc.timestamp_literal("2025-03-08 12:00").alias("start")
    )
    shifted_df = start_df.select(
        utc.add_days("start", "2"), utc.add_days("start", "2147483647")
    )
    assert collect_rows(shifted_df) == [(at("2025-03-10 12:00"), None)]


def test_deterministic_uuids_are_valid_unique_and_independent_of_partitioning(spark):
    def generate_ids(partitions):
        return {
            value
            for (value,) in collect_rows(
                spark.range(0, 500, 1, partitions).select(
                    deterministic_uuid("test", "id")
                )
            )
        }

    assert len(generate_ids(1)) == 500 and generate_ids(1) == generate_ids(7)
    assert all(
        str(UUID(value)) == value and UUID(value).version == 8
        for value in generate_ids(1)
    )
