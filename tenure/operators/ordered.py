"""Window functions that stay parallel under key skew.

A standard window sorts each key in a single task. Here the rows of hot keys are range-partitioned
into ordered slices. The window runs within each slice, and a one-row summary per slice provides
the carry: the contribution of the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
)

from tenure.operators.skew import SLICE, hot_key_predicate, with_range_slices
from tenure.sources.scratch import materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function, split into the steps that compute it slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value within a slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice for use by other slices, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice, given the summaries and a window over a key's slices."""
    combine: Callable[[Column, Column], Column]
    """Computes the final value from the local value and the carry, which may be null."""


def row_number() -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda _: count("*"),
        carry=lambda counts, slice_window: F.sum(counts).over(
            _frame_before_current(slice_window)
        ),
        combine=_add_carry,
    )


def running_sum(column: str) -> SlicedWindowFunction:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(coalesce(column, lit(0))).over(
            _frame_through_current(window)
        ),
        summary=lambda _: F.sum(column),
        carry=lambda sums, slice_window: F.sum(sums).over(
            _frame_before_current(slice_window)
        ),
        combine=_add_carry,
    )


def running_max(column: str) -> SlicedWindowFunction:
    """Compute the cumulative maximum through the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.max(column).over(_frame_through_current(window)),
        summary=lambda _: F.max(column),
        carry=lambda maxima, slice_window: F.max(maxima).over(
            _frame_before_current(slice_window)
        ),
        combine=greatest,
    )


def preceding_max(column: str) -> SlicedWindowFunction:
    """Compute the cumulative maximum, excluding the current row."""
    return replace(
        running_max(column),
        within=lambda window: F.max(column).over(_frame_before_current(window)),
    )


def lag(column: str) -> SlicedWindowFunction:
    return _offset_function(column, F.lag, max_by)


def lead(column: str) -> SlicedWindowFunction:
    return _offset_function(column, F.lead, min_by)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Add window columns partitioned by `keys` and sorted ascending by `order`, which must have no ties."""
    is_hot = hot_key_predicate(rows, keys)
    if is_hot is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: window_fn.combine(window_fn.within(window), lit(None))
                for name, window_fn in columns.items()
            }
        )

    sliced = with_range_slices(rows.filter(is_hot), [*keys, *order])
    return _apply_sliced_windows(
        sliced.unionByName(rows.filter(~is_hot), allowMissingColumns=True),
        sliced,
        keys,
        order,
        columns,
    )


def with_running_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Like `with_running`, but slice all rows. Use when the input is known to be skewed to a few keys."""
    sliced = with_range_slices(rows, [*keys, *order])
    return _apply_sliced_windows(sliced, sliced, keys, order, columns)


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], column: str, first: int = 1
) -> DataFrame:
    """Number all rows consecutively by `order`, which must have no ties, using one shuffle and no window.

    The rows are globally sorted and materialised with their partition id and position within it.
    Only per-partition statistics are collected to the driver, to compute each partition's offset.
    """
    indexed = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE}",
            "monotonically_increasing_id() AS _place",
        )
    )
    offsets, start = {}, first
    for slice_id, row_count, min_position in sorted(
        indexed.groupBy(SLICE).agg(count("*"), F.min("_place")).collect()
    ):
        offsets[slice_id] = start - min_position
        start += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    return indexed.withColumn(
        column, expr(f"_place + array({offsets_sql})[{SLICE}]")
    ).drop(SLICE, "_place")


def with_serial_ids(
    rows: DataFrame, order: Sequence[str], highest: int | None
) -> DataFrame:
    """Add a gapless sequential `id` starting after the `highest` existing id, or at 1 if there is none."""
    return with_row_numbers(rows, order, "id", first=(highest or 0) + 1)


def _apply_sliced_windows(
    rows: DataFrame,
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Add the window columns to `rows`. `sliced` is the subset of `rows` that has a slice id."""
    window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    local_results = rows.withColumns(
        {name: window_fn.within(window) for name, window_fn in columns.items()}
    )
    carries = broadcast(_compute_slice_carries(sliced, keys, order, columns))
    return (
        local_results.join(carries, struct(*keys, SLICE) == col("_piece"), "left")
        .withColumns(
            {
                name: window_fn.combine(col(name), col("_carry")[name])
                for name, window_fn in columns.items()
            }
        )
        .drop(SLICE, "_piece", "_carry")
    )


def _compute_slice_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Return one carry row per slice of each multi-slice key: at most two rows per shuffle partition."""
    sort_key = struct(*order)
    summaries = sliced.groupBy(*keys, SLICE).agg(
        *(
            window_fn.summary(sort_key).alias(name)
            for name, window_fn in columns.items()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    carry = struct(
        *(
            window_fn.carry(col(name), slice_window).alias(name)
            for name, window_fn in columns.items()
        )
    )
    spans_slices = count("*").over(Window.partitionBy(*keys)) > 1
    carries = summaries.select(
        struct(*keys, SLICE).alias("_piece"),
        carry.alias("_carry"),
        spans_slices.alias("_is_cut"),
    )
    return carries.filter("_is_cut").drop("_is_cut")


def _offset_function(
    column: str, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row.
    value = struct(col(column).alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda boundary_values, slice_window: offset_fn(boundary_values).over(
            slice_window
        ),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def _add_carry(local: Column, carry: Column) -> Column:
    return local + coalesce(carry, lit(0))


def _frame_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
