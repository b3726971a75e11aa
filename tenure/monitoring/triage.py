"""Group dead letters into recurring causes by normalizing their free-text error reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    nullif,
    regexp_replace,
    trim,
)

from tenure.model.events import EVENT_COLUMNS
from tenure.model.lifecycle import EVENT_TYPES, STATUSES

NO_REASON = "(no reason given)"

_FIELD_NAME = "|".join(EVENT_COLUMNS)
_COMPOUND_FIELD_NAME = "|".join(name for name in EVENT_COLUMNS if "_" in name)

# Applied in order: strip stack frames first, then mask the values that vary between errors with the same cause.
_NORMALIZATION_RULES = (
    (r"(?m)^Traceback \(most recent call last\):$", ""),
    (r'(?m)^\h*+File "[^"\n]*+", line \d++[^\n]*+(?:\n {4}[^\n]*+){0,2}', ""),
    (r"(?m)^\h++(?:at \S+\([^)\n]*+\)|\.\.\. \d++ more)\h*+$", ""),
    (
        r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b\p{XDigit}{16,}+\b|\b0x\p{XDigit}++\b",
        "<id>",
    ),
    (r"\b\d{4}-\d\d-\d\d(?:[T ]\d\d:[\d:.]++(?:Z|[+-]\d\d:\d\d)?)?", "<time>"),
    (r"(?<!\S)[^\s@]++@[^\s@]++", "<email>"),
    (r"""(?<!\w)(?:'[^'\n]*+'|"[^"\n]*+")""", "<text>"),
    (r"(?<!\w)\d++(?:\.\d++)*+", "<n>"),
    (
        rf"\b(?:{_COMPOUND_FIELD_NAME})\b|\b(?:{_FIELD_NAME})(?=:)|(?<=[:,] )(?:{_FIELD_NAME})(?=[,;]|$)",
        "<field>",
    ),
    (rf"(?<=from )(?:{'|'.join(STATUSES)}|no status)\b", "<status>"),
    (rf"\b(?:{'|'.join(EVENT_TYPES)})\b", "<type>"),
    (r"(?m)^([^\n]++)(?:\n\1$)++", "$1"),
    (r"(?:, <field>)++", ""),
    (r"\s++", " "),
)


def normalize_reason(reason_column: str = "error_reason") -> Column:
    """Strip stack frames from an error reason and mask IDs, timestamps, numbers and other variable values."""
    template = col(reason_column)
    for pattern, replacement in _NORMALIZATION_RULES:
        template = regexp_replace(template, pattern, replacement)
    return coalesce(nullif(trim(template), lit("")), lit(NO_REASON))


def reason_groups(dead_letters: DataFrame) -> DataFrame:
    """Return one row per normalized reason, with counts, first and last seen times and the latest example."""
    return (
        dead_letters.withColumn("cause", normalize_reason())
        .groupBy("cause")
        .agg(
            count("*").alias("letters"),
            expr("count_if(resolved IS NOT TRUE) AS unresolved"),
            count_distinct("source_topic").alias("topics"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.max("id").alias("example_id"),
            max_by("error_reason", "id").alias("example_reason"),
        )
        .withColumn("share", col("letters") / dead_letters.select(count("*")).scalar())
    )
