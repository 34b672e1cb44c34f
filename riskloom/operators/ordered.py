"""Skew-tolerant window functions over each key's ordered rows.

A plain window sorts each key in one task. Here, hot keys are range-partitioned into blocks that are windowed in
parallel. Results are then carried across block boundaries using a summary with one row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.skew import BLOCK_COLUMN, HotKeys, assign_range_blocks
from riskloom.scratch import materialize


@dataclass(frozen=True)
class CombinableAggregate:
    """An aggregate that ignores nulls and whose partial results can be combined."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_aggregate(value: Column) -> CombinableAggregate:
    return CombinableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_aggregate(value: Column) -> CombinableAggregate:
    return CombinableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> CombinableAggregate:
    return CombinableAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    aggregates: Mapping[str, CombinableAggregate],
) -> DataFrame:
    """Add a column for each named aggregate, computed over the key's rows up to and including the current row."""
    partition_cols = [*hot_keys.columns, BLOCK_COLUMN] if hot_keys else hot_keys.columns
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_exprs = {
        name: agg.aggregate(agg.value).over(running_window)
        for name, agg in aggregates.items()
    }
    if not hot_keys:
        return rows.withColumns(window_exprs)
    blocks = assign_range_blocks(rows, hot_keys, order_by)
    return merge_preceding_blocks(
        blocks.withColumns(window_exprs),
        blocks.filter(hot_keys.holds),
        hot_keys,
        aggregates,
    )


def _block_join_key(hot_keys: HotKeys) -> Column:
    """Pack a row's key and block into a struct for use as a null-safe join key."""
    return F.struct(*hot_keys.columns, BLOCK_COLUMN).alias("_key_block")


def merge_preceding_blocks(
    partial_results: DataFrame,
    blocks: DataFrame,
    hot_keys: HotKeys,
    aggregates: Mapping[str, CombinableAggregate],
) -> DataFrame:
    """Combine the per-block aggregates in `partial_results` with those of the key's preceding blocks."""
    preceding_window = (
        Window.partitionBy(*hot_keys.columns)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_struct = F.struct(
        *(
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    prefix_aggregates = (
        blocks.groupBy(*hot_keys.columns, BLOCK_COLUMN)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(_block_join_key(hot_keys), prefix_struct.alias("_earlier"))
    )
    return (
        partial_results.select("*", _block_join_key(hot_keys))
        .join(materialize(prefix_aggregates), "_key_block", "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col("_earlier")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop(BLOCK_COLUMN, "_key_block", "_earlier")
    )


def with_lag_and_lead(
    rows: DataFrame, hot_keys: HotKeys, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the lag (`previous`) and lead (`following`) of a non-null `value` per key, or null if no such row exists."""
    partition_cols = [*hot_keys.columns, BLOCK_COLUMN] if hot_keys else hot_keys.columns
    row_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    window_exprs = {
        "previous": F.lag(value).over(row_window),
        "following": F.lead(value).over(row_window),
    }
    if not hot_keys:
        return rows.withColumns(window_exprs)

    blocks = assign_range_blocks(rows, hot_keys, order_by)
    # There are at most MAX_BLOCKS + MAX_HOT_KEYS boundary rows, so they are safe to broadcast.
    block_window = Window.partitionBy(*hot_keys.columns).orderBy(BLOCK_COLUMN)
    boundaries = (
        blocks.filter(hot_keys.holds)
        .groupBy(*partition_cols)
        .agg(
            F.min_by(value, F.struct(*order_by)).alias("head"),
            F.max_by(value, F.struct(*order_by)).alias("tail"),
        )
        .withColumns(
            {
                "_before": F.lag("tail").over(block_window),
                "_after": F.lead("head").over(block_window),
            }
        )
        .select(_block_join_key(hot_keys), "_before", "_after")
    )
    return (
        blocks.withColumns(window_exprs)
        .select("*", _block_join_key(hot_keys))
        .join(F.broadcast(boundaries), "_key_block", "left")
        .withColumns(
            {
                "previous": F.coalesce("previous", "_before"),
                "following": F.coalesce("following", "_after"),
            }
        )
        .drop(BLOCK_COLUMN, "_key_block", "_before", "_after")
    )
