"""Strict, typed parsing of JSON objects.

`from_json` is unsuitable for validation: it coerces numbers to strings, rounds amounts, parses dates
leniently and treats an explicit null as a missing field. Here a document is parsed once into a variant
and each field is cast to its `FieldKind`. A type mismatch yields null without affecting other fields.

The casts are built as SQL strings: parsing one string is far cheaper than building the equivalent
chain of `Column` calls, each of which is a round trip to the JVM.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tenure.functions.identifiers import normalize_uuid_sql
from tenure.functions.utc import MICROS_PER_MINUTE
from tenure.model.fields import FieldKind

# Column holding the parsed JSON object; null if the input is not a valid object.
OBJECT_COLUMN = "json_object"

# All top-level fields of the parsed object, as map<string,variant>.
ENTRIES_SQL = f"try_variant_get({OBJECT_COLUMN}, '$[0]', 'map<string,variant>')"

_PLAIN_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_SECONDS_PATTERN = r":[0-5]\d(?:\.\d{1,6})?"
_FULL_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:Z|[+-]0\d:[0-5]\d)\z"
_LENIENT_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?:\z|[T ]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"

# Accepted boolean representations (case-insensitive).
_TRUE_PATTERN = r"(?i)\A(?:true|t|yes|y|on|1)\z"
_FALSE_PATTERN = r"(?i)\A(?:false|f|no|n|off|0)\z"


def pushdown_barrier_sql(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    A filter pushed through a projection re-evaluates the projected expressions at every reference.
    Filters on a generator's output cannot be pushed past it.
    """
    return f"explode_outer(array({expression}))"


def with_json_object(df: DataFrame, json_expr: str) -> DataFrame:
    """Parse the SQL expression `json_expr` into `OBJECT_COLUMN`; null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text
    is parsed as the first element of an array, followed by its own hash as a sentinel. Any trailing
    content either makes the array invalid or displaces the sentinel.
    """
    wrapped = "try_parse_json(concat('[', _text, ',', xxhash64(_text), ']'))"
    hash_matches = "try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(_text)"
    validated = rf"IF({hash_matches} AND _text RLIKE r'\A\s*+\{{', _sealed, NULL)"
    return (
        df.selectExpr("*", f"{json_expr} AS _text")
        .selectExpr("*", f"{wrapped} AS _sealed")
        .selectExpr(
            "* EXCEPT (_text, _sealed)",
            f"{pushdown_barrier_sql(validated)} AS {OBJECT_COLUMN}",
        )
    )


def with_json_fields(
    parsed_df: DataFrame, schema: Mapping[str, FieldKind]
) -> DataFrame:
    """Extract each field in `schema` from `OBJECT_COLUMN` as a typed column; null if missing or mistyped.

    Fields of the same kind share one cast expression, which is mapped over their values. One cast per
    field would generate a method too large for the JVM to compile, and run at half the speed.
    """
    names_by_kind: dict[FieldKind, list[str]] = defaultdict(list)
    for name, kind in schema.items():
        names_by_kind[kind].append(name)

    raw_structs, cast_exprs = [], {}
    for kind, names in names_by_kind.items():
        values = f"array({', '.join(f'_fields.`{name}`' for name in names)})"
        raw_structs.append(
            f"struct({values} AS values, CAST({values} AS array<string>) AS texts) AS {kind.name}"
        )
        cast_lambda = f"(_value, _text) -> IF(_text IS NULL, NULL, {cast_variant_sql(kind, '_value', '_text')})"
        cast_exprs[f"_{kind.name}"] = (
            f"zip_with(_cells.{kind.name}.values, _cells.{kind.name}.texts, {cast_lambda})"
        )

    fields_ddl = ", ".join(f"`{name}`: variant" for name in schema)
    columns = (
        f"get(_{kind.name}, {names_by_kind[kind].index(name)}) AS `{name}`"
        for name, kind in schema.items()
    )
    return (
        parsed_df.selectExpr(
            "*",
            f"try_variant_get({OBJECT_COLUMN}, '$[0]', 'struct<{fields_ddl}>') AS _fields",
        )
        .selectExpr(
            "* EXCEPT (_fields)",
            pushdown_barrier_sql(f"struct({', '.join(raw_structs)})") + " AS _cells",
        )
        .selectExpr(
            "* EXCEPT (_cells)",
            *(f"{sql} AS {column}" for column, sql in cast_exprs.items()),
        )
        .selectExpr(f"* EXCEPT ({', '.join(cast_exprs)})", *columns)
    )


def get_field_sql(name: str) -> str:
    """Extract a field of `OBJECT_COLUMN` as a variant. A JSON null is a variant null; a missing field is SQL NULL."""
    return f"try_variant_get({OBJECT_COLUMN}, '$[0].{name}')"


def is_absent_sql(name: str) -> str:
    """Check whether a parsed object exists but lacks the field. An explicit null counts as present."""
    return f"({OBJECT_COLUMN} IS NOT NULL AND {get_field_sql(name)} IS NULL)"


def is_string_sql(variant: str) -> str:
    return f"schema_of_variant({variant}) = 'STRING'"


def is_number_sql(variant: str, text: str) -> str:
    """Check whether a value is a JSON number or a string containing a plain decimal."""
    return f"({text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' OR schema_of_variant({variant}) = 'DOUBLE')"


def cast_variant_sql(kind: FieldKind, variant: str, text: str) -> str:
    """Cast `variant`, whose string form is `text`, to the SQL type of `kind`; null if invalid."""
    match kind:
        case FieldKind.TEXT:
            return f"IF({is_string_sql(variant)}, {text}, NULL)"
        case FieldKind.UUID:
            return f"IF({is_string_sql(variant)}, {normalize_uuid_sql(text)}, NULL)"
        case FieldKind.TIME:
            return _parse_timestamp_sql(text)
        case FieldKind.NUMBER | FieldKind.MONEY:
            return f"IF({is_number_sql(variant, text)}, try_cast({text} AS {kind.sql_type}), NULL)"
        case FieldKind.AMOUNT:
            return _exact_decimal_sql(
                variant, text, precision=10, scale=2, positive=True
            )
        case FieldKind.INT | FieldKind.BIGINT | FieldKind.COUNT:
            integer = _exact_decimal_sql(
                variant, text, precision=19, scale=0, positive=kind is FieldKind.COUNT
            )
            return f"try_cast({integer} AS {kind.sql_type})"
        case FieldKind.FLAG:
            return f"CASE WHEN {text} RLIKE r'{_TRUE_PATTERN}' THEN true WHEN {text} RLIKE r'{_FALSE_PATTERN}' THEN false END"
        case FieldKind.JSON:
            return f"IF({text} IS NULL, NULL, to_json({variant}))"


def _exact_decimal_sql(
    variant: str, text: str, precision: int, scale: int, positive: bool
) -> str:
    """Cast a number to a decimal; null if the cast would round it."""
    decimal = f"try_cast({text} AS decimal({precision},{scale}))"
    is_exact_plain = rf"{text} RLIKE r'\A-?\d++(?:\.(?=\d)\d{{0,{scale}}}0*+)?\z'"
    is_exact_double = f"schema_of_variant({variant}) = 'DOUBLE' AND try_cast({text} AS double) = {decimal}"
    sign_check = f" AND {decimal} > 0" if positive else ""
    return f"IF(({is_exact_plain} OR {is_exact_double}){sign_check}, {decimal}, NULL)"


def _parse_timestamp_sql(text: str) -> str:
    """Parse a timestamp, casting full forms directly. Spark's cast reads short forms in the session
    time zone and rejects some valid offsets, so those are padded, cast as UTC and then shifted.
    """
    padded = f"overlay('0000-00-00T00:00:00' PLACING regexp_extract({text}, r'{_LENIENT_TIMESTAMP_PATTERN}', 1) FROM 1)"
    minutes = f"try_cast(substr({text}, -5, 2) AS bigint) * 60 + try_cast(substr({text}, -2) AS bigint)"
    sign = f"IF(substr({text}, -6, 1) = '-', -1, 1)"
    offset_minutes = (
        f"IF(substr({text}, -6, 4) RLIKE '[+-]..:', {sign} * ({minutes}), 0)"
    )
    local_micros = f"unix_micros(try_cast(concat({padded}, 'Z') AS timestamp))"
    utc_timestamp = (
        f"timestamp_micros({local_micros} - {offset_minutes} * {MICROS_PER_MINUTE})"
    )
    return f"IF({text} RLIKE r'{_FULL_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp), {utc_timestamp})"
