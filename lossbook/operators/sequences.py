"""Skew-tolerant running aggregates over ordered rows.

A standard window sorts all rows of a key in one task, and ``scan`` uses one for non-hot keys. A
hot key is range partitioned and its ranges are scanned in parallel. Each range is then adjusted
using a one-row summary of the neighbouring ranges. Both paths give the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from lossbook.functions.columns import ColumnOrName, as_column, is_true
from lossbook.operators.skew import IS_HOT, HotKeys, find_hot_keys
from lossbook.storage import checkpoint

_RANGE_ID = "_slice"


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per range partition and then combined.

    Attributes:
        local: Computes the value over a window, ignoring other ranges.
        summary: Aggregates one range, given each row's sort key.
        carry: Computes the value carried into a range, given the summaries and a window over them.
        combine: Computes the final value from the local value and the carry.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_total(value: ColumnOrName) -> RunningAggregate:
    """Sum through the current row, skipping nulls."""
    return RunningAggregate(
        local=lambda window: F.sum(value).over(cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(preceding_frame(window)),
        combine=lambda local, carry: coalesce(local + carry, local, carry),
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the key, as a long."""
    return running_total(lit(1))


def forward_fill(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(
        local=lambda window: last(value, ignorenulls=True).over(
            cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(
            value, when(as_column(value).isNotNull(), sort_key)
        ),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            preceding_frame(window)
        ),
    )


def cumulative_any(condition: Column) -> RunningAggregate:
    """Return whether the current row or any earlier row meets the condition."""
    return RunningAggregate(
        local=lambda window: bool_or(is_true(condition)).over(cumulative_frame(window)),
        summary=lambda sort_key: bool_or(condition),
        carry=lambda summary, window: bool_or(summary).over(preceding_frame(window)),
        combine=lambda local, carry: local | is_true(carry),
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row's columns as a struct; null on a key's first row."""
    return _adjacent_row(struct(*columns), lag, max_by)


def next_row(*columns: str) -> RunningAggregate:
    """Return the next row's columns as a struct; null on a key's last row."""
    return _adjacent_row(struct(*columns), lead, min_by)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    folds: Mapping[str, RunningAggregate],
    hot: HotKeys | Literal["sample"] = "sample",
) -> DataFrame:
    """Add or replace one column per running aggregate in ``folds``, computed within each key.

    Args:
        keys: Columns to partition by. If empty, the whole table is treated as one sequence.
        order: Sort columns within a key, ascending with nulls first. There must be no ties.
        hot: A result of ``find_hot_keys``, if the caller can compute it from a cheaper table.
    """
    if not keys:
        return _scan_in_ranges(df, keys, order, folds)
    if hot == "sample":
        hot = find_hot_keys(df, keys)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    running_cols = {name: agg.local(key_window) for name, agg in folds.items()}
    if hot is None:
        return df.withColumns(running_cols)
    flagged_df = checkpoint(hot.flag(df))
    non_hot_df = flagged_df.filter(~col(IS_HOT)).withColumns(running_cols)
    hot_df = _scan_in_ranges(flagged_df.filter(IS_HOT), keys, order, folds)
    return non_hot_df.unionByName(hot_df).drop(IS_HOT)


def _scan_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    folds: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to ensure both passes see the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_ID, struct(spark_partition_id().alias(_RANGE_ID), *keys)
        )
    )
    summary_window = Window.partitionBy(
        *(f"{_RANGE_ID}.{key}" for key in keys)
    ).orderBy(_RANGE_ID)
    summaries = partitioned_df.groupBy(_RANGE_ID).agg(
        *(agg.summary(struct(*order)).alias(name) for name, agg in folds.items())
    )
    carry_cols = (
        agg.carry(col(name), summary_window).alias(name) for name, agg in folds.items()
    )
    carry_df = summaries.select(_RANGE_ID, struct(*carry_cols).alias("_carry"))

    range_window = Window.partitionBy(_RANGE_ID).orderBy(*order)
    local_df = partitioned_df.withColumns(
        {name: agg.local(range_window) for name, agg in folds.items()}
    )
    combined_cols = {
        name: agg.combine(col(name), col("_carry")[name]).cast(
            local_df.schema[name].dataType
        )
        for name, agg in folds.items()
    }
    return (
        local_df.join(carry_df, _RANGE_ID)
        .withColumns(combined_cols)
        .drop(_RANGE_ID, "_carry")
    )


def _adjacent_row(
    row: Column,
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[[Column, Column], Column],
) -> RunningAggregate:
    return RunningAggregate(
        local=lambda window: offset_fn(row).over(window),
        summary=lambda sort_key: boundary_fn(row, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
    )
