"""Date and time arithmetic in UTC.

Spark's built-in date functions depend on the session time zone. These helpers use epoch
microseconds, so idempotency keys and daily reports are identical across sessions.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, expr, lit, trunc

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# `to_json` options that preserve microseconds and write an explicit +00:00 offset.
JSON_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

TimestampLike = datetime | date | str

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(timestamp: TimestampLike) -> datetime:
    """Convert a datetime, date or ISO 8601 string to an aware UTC datetime. Naive input is treated as UTC."""
    parsed = datetime.fromisoformat(
        timestamp if isinstance(timestamp, str) else timestamp.isoformat()
    )
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def to_epoch_micros(timestamp: TimestampLike) -> int:
    return (as_utc(timestamp) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(timestamp: TimestampLike, **offset: float) -> Column:
    """Return a timestamp literal, shifted by the `timedelta` keyword arguments in `offset`."""
    return expr(
        f"timestamp_micros({to_epoch_micros(as_utc(timestamp) + timedelta(**offset))})"
    )


def in_time_range(
    ts_col: str, start: TimestampLike | None, end: TimestampLike | None
) -> Column:
    """Check whether a timestamp is in the half-open range [`start`, `end`). None means unbounded."""
    after_start = (
        lit(True) if start is None else col(ts_col) >= timestamp_literal(start)
    )
    return (
        after_start
        if end is None
        else after_start & (col(ts_col) < timestamp_literal(end))
    )


def epoch_periods_sql(ts_expr: str, period_micros: int) -> str:
    """Build SQL for the number of whole periods since the epoch, rounding down even before 1970."""
    return f"((unix_micros({ts_expr}) - pmod(unix_micros({ts_expr}), {period_micros})) div {period_micros})"


def day_sql(ts_expr: str) -> str:
    return f"date_from_unix_date(int({epoch_periods_sql(ts_expr, MICROS_PER_DAY)}))"


def epoch_minute(ts_expr: str) -> Column:
    return expr(epoch_periods_sql(ts_expr, MICROS_PER_MINUTE))


def day(ts_expr: str) -> Column:
    return expr(day_sql(ts_expr))


def week_start(ts_expr: str) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return trunc(day(ts_expr), "week")


def month_start(ts_expr: str) -> Column:
    return trunc(day(ts_expr), "month")


def month_index(ts_expr: str, base_year: int) -> Column:
    """Return the zero-based month offset from January of `base_year`; negative for earlier months."""
    return expr(
        f"(year({day_sql(ts_expr)}) - {base_year:d}) * 12 + month({day_sql(ts_expr)}) - 1"
    )


def month_from_index(index_col: str, base_year: int) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return add_months(lit(date(base_year, 1, 1)), col(index_col))


def add_days(ts_expr: str, days: str) -> Column:
    """Add `days` 24-hour days to a timestamp; null on overflow."""
    offset_micros = f"try_multiply(bigint({days}), {MICROS_PER_DAY})"
    return expr(f"timestamp_micros(try_add(unix_micros({ts_expr}), {offset_micros}))")
