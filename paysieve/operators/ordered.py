"""Skew-resistant window operators that spread large keys across tasks.

A window partitioned by key sorts all of that key's rows in one task. These operators split the
sorted rows into slices, apply the window per slice, and carry only aggregates between slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.columns import null_cells
from paysieve.sources.scratch import materialize

SLICE_COLUMN = "slice_no"
POSITION_COLUMN = "place_no"
ROWS_PER_SLICE = 2**15
# monotonically_increasing_id() stores the row number in these low bits, below the partition ID.
ROW_NUMBER_BITS = 33


def up_to_here(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_here(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_ordered_slices(
    table: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort by ``order_by``, add an increasing ``POSITION_COLUMN``, and assign consecutive rows
    to numbered slices of at most ``ROWS_PER_SLICE`` rows.

    Slice boundaries depend on sampling and vary between runs, so materialize the result before
    reusing it.
    """
    sorted_df = table.orderBy(*order_by).withColumn(
        POSITION_COLUMN, F.monotonically_increasing_id()
    )
    return sorted_df.withColumn(
        SLICE_COLUMN, F.expr(f"{POSITION_COLUMN} div {ROWS_PER_SLICE}")
    )


def with_running_totals(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Add per-key sums for each of ``values``: ``running_<value>`` up to and including the
    current row, and the total ``overall_<value>``. Keys must be non-null; ``keys`` may be empty.
    """
    sliced_df = materialize(with_ordered_slices(table, [*keys, *order_by]))
    # This window runs over one aggregated row per key and slice, not the input rows.
    key_window = Window.partitionBy(*keys)
    slice_offsets = (
        sliced_df.groupBy(SLICE_COLUMN, *keys)
        .agg(*[F.sum(value).alias(value) for value in values])
        .select(
            SLICE_COLUMN,
            *keys,
            *[
                F.sum(v)
                .over(before_here(key_window.orderBy(SLICE_COLUMN)))
                .alias(f"before_{v}")
                for v in values
            ],
            *[F.sum(v).over(key_window).alias(f"overall_{v}") for v in values],
        )
    )
    slice_window = up_to_here(
        Window.partitionBy(SLICE_COLUMN, *keys).orderBy(POSITION_COLUMN)
    )
    running_totals = {
        f"running_{value}": F.coalesce(f"before_{value}", F.lit(0))
        + F.sum(value).over(slice_window)
        for value in values
    }
    joined_df = sliced_df.join(slice_offsets, [SLICE_COLUMN, *keys])
    return joined_df.withColumns(running_totals).drop(
        SLICE_COLUMN, POSITION_COLUMN, *[f"before_{v}" for v in values]
    )


def with_latest(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    value: Column,
) -> DataFrame:
    """Forward-fill the last non-null ``value`` into ``name``, per key and sorted by ``order_by``.

    With the rows of two tables interleaved by time, this is an as-of join. Slice boundaries can
    fall between any two rows, even those with the same key and timestamp.
    """
    return with_latest_values(table, keys, order_by, {name: value})


def with_previous(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    skip_repeats: bool = False,
) -> DataFrame:
    """Add ``previous``, the last non-null ``value`` among the key's preceding rows in ``order_by``.

    Callers that only detect changes can set ``skip_repeats``; see ``with_latest_values``.
    """
    return with_latest_values(
        table, keys, order_by, {"previous": value}, before_here, skip_repeats
    )


def with_latest_values(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: dict[str, Column],
    frame: Callable[[WindowSpec], WindowSpec] = up_to_here,
    skip_repeats: bool = False,
) -> DataFrame:
    """Forward-fill several values independently, like ``with_latest``, without extra passes.

    With ``skip_repeats``, consecutive duplicates (same key and values) are dropped before
    materialization, unless they start a slice. Results for the remaining rows are unchanged.
    """

    def forward_fill(window: WindowSpec) -> dict[str, Column]:
        return {name: F.last(name, ignorenulls=True).over(window) for name in values}

    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(POSITION_COLUMN)
    sorted_df = with_ordered_slices(table, [*keys, *order_by])
    if skip_repeats:
        current_values = F.struct(*values.values())
        is_repeat = current_values.eqNullSafe(F.lag(current_values).over(slice_window))
        sorted_df = (
            sorted_df.withColumn("is_repeat", is_repeat)
            .filter("NOT is_repeat")
            .drop("is_repeat")
        )
    sliced_df = materialize(sorted_df).withColumns(values)
    slice_last_values = sliced_df.groupBy(SLICE_COLUMN, *keys).agg(
        *[
            F.max_by(n, F.when(F.col(n).isNotNull(), F.col(POSITION_COLUMN))).alias(n)
            for n in values
        ]
    )
    carryover_df = slice_last_values.withColumns(
        forward_fill(before_here(Window.partitionBy(*keys).orderBy(SLICE_COLUMN)))
    )
    all_null = null_cells(values) == len(values)
    # Carryover rows have a null position, so they sort before the slice's own rows.
    return (
        sliced_df.unionByName(carryover_df.filter(~all_null), allowMissingColumns=True)
        .withColumns(forward_fill(frame(slice_window)))
        .filter(F.col(POSITION_COLUMN).isNotNull())
        .drop(SLICE_COLUMN, POSITION_COLUMN)
    )
