"""Filter web captures against blocklists and allowlists as of each page's fetch time.

Each list is a timestamped change log. An entry is a domain, which also matches its subdomains,
with an optional path prefix: `example.com`, `example.com/forum/adult`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    isnotnull,
    least,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
)

from tenure.operators.ordered import (
    lead,
    running_max,
    with_running,
    with_running_in_slices,
)
from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

# Change actions in ascending precedence, used to break ties between changes to an entry at the same timestamp.
ACTIONS = ("remove", "allow", "block")

_CAPTURE_COLUMNS = ["page_id", "url", "fetched_at"]

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)(?::\d*)?([^?#\s]*)"


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log (entry, action, dated) to `entry`, `action`, `valid_from` and `valid_until`.

    A block or allow action is valid from its date (inclusive) to the entry's next change (exclusive).
    `valid_until` is null if there is no later change. Changes without a host, a date or a known action
    are ignored, and repeated changes are deduplicated.
    """
    actions = array(*map(lit, ACTIONS))
    normalized = changes.filter(size(_host_labels("entry")) > 0).select(
        _format_entry(_host_labels("entry"), _path_segments("entry")).alias("entry"),
        col("dated").try_cast("timestamp").alias("valid_from"),
        array_position(actions, col("action")).cast("int").alias("precedence"),
    )
    deduplicated = normalized.filter(
        "valid_from IS NOT NULL AND precedence > 0"
    ).groupBy("entry", "valid_from")
    deduplicated = deduplicated.agg(
        element_at(actions, F.max("precedence")).alias("action")
    )
    intervals = with_running(
        deduplicated, ["entry"], ["valid_from"], valid_until=lead("valid_from")
    )
    return intervals.filter("action != 'remove'").select(
        "entry", "action", "valid_from", "valid_until"
    )


def evaluate_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Evaluate each capture (page_id, url, fetched_at) against the entries active at its fetch time.

    Returns those columns, `host`, the number of `active_entries` matching the URL, the most specific
    `entry` with its `action`, `valid_from` and `valid_until`, and `kept`. The longest domain takes
    precedence, followed by the longest path. Host matching ignores case, port and user info; paths
    must match exactly, on whole segments.

    Captures that match no active entry are kept, as are those with a null or unparseable URL or
    timestamp. Rows are deduplicated. Extra columns are ignored, and either input may be empty.
    """
    captures = captures.select(
        "page_id", "url", col("fetched_at").try_cast("timestamp").alias("fetched_at")
    )
    matches = _join_active_entries(
        captures, materialize(build_validity_intervals(changes))
    )
    specificity = struct(size(_host_labels("entry")), length("entry"))
    interval = struct("entry", "action", "valid_from", "valid_until")
    best_match = max_by(interval, when(isnotnull("entry"), specificity))
    by_capture = captures.unionByName(matches, allowMissingColumns=True).groupBy(
        *_CAPTURE_COLUMNS
    )
    return by_capture.agg(
        count("entry").alias("active_entries"), best_match.alias("ruling")
    ).select(
        *_CAPTURE_COLUMNS,
        nullif(array_join(_host_labels("url"), "."), lit("")).alias("host"),
        "active_entries",
        "ruling.*",
        (~col("ruling.action").eqNullSafe("block")).alias("kept"),
    )


def drop_blocked(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows of `captures` that `evaluate_captures` marks as kept, preserving all columns."""
    join_key = struct(
        "page_id", "url", col("fetched_at").try_cast("timestamp").alias("fetched_at")
    ).alias("key")
    blocked = materialize(
        evaluate_captures(captures, changes).filter("NOT kept").select(join_key)
    )
    return lookup_join(
        captures.select(join_key, struct("*").alias("row")),
        blocked,
        ["key"],
        "left_anti",
    ).select("row.*")


def _join_active_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join captures to entries: one row per distinct capture and matching entry active at fetch time.

    Captures and interval starts are merged into one timeline per entry, and each capture takes the
    most recent start. This avoids joining a capture to the entry's other intervals, and the timeline
    of a skewed host is split across tasks.
    """
    max_labels, max_segments = intervals.agg(
        F.max(size(_host_labels("entry"))), F.max(size(_path_segments("entry")))
    ).first()
    candidates = _with_covering_entries(
        captures.filter(isnotnull("fetched_at")), max_labels or 1, max_segments or 0
    )
    candidates = lookup_join(
        candidates, intervals.select("entry").distinct(), ["entry"], "inner"
    ).distinct()
    candidates = candidates.withColumns(
        {"moment": col("fetched_at"), "is_capture": lit(True)}
    )
    interval_starts = intervals.select(
        "entry",
        col("valid_from").alias("moment"),
        lit(False).alias("is_capture"),
        struct("valid_from", "valid_until", "action").alias("interval"),
    )
    timelines = candidates.unionByName(interval_starts, allowMissingColumns=True)
    order_by = ["moment", "is_capture", "page_id", "url"]
    merged = with_running_in_slices(
        timelines, ["entry"], order_by, latest=running_max("interval")
    )
    matched = merged.filter("is_capture AND latest IS NOT NULL").select(
        *_CAPTURE_COLUMNS, "entry", "latest.*"
    )
    return matched.filter("valid_until IS NULL OR fetched_at < valid_until")


def _with_covering_entries(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into one row per `entry` that could match its URL, up to the maximum listed depth."""
    label_counts = sequence(lit(1), least(size("labels"), lit(max_labels)))
    segment_counts = sequence(lit(0), least(size("segments"), lit(max_segments)))
    domain = F.slice("labels", -col("label_count"), col("label_count"))
    return (
        captures.withColumns(
            {"labels": _host_labels("url"), "segments": _path_segments("url")}
        )
        .filter(size("labels") > 0)
        .withColumn("label_count", explode(label_counts))
        .withColumn("segment_count", explode(segment_counts))
        .select(
            *_CAPTURE_COLUMNS,
            _format_entry(domain, F.slice("segments", 1, col("segment_count"))).alias(
                "entry"
            ),
        )
    )


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"^\*|\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), r"[/\\]"), "")


def _format_entry(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
