"""As-of joins and trailing windows, computed without range joins.

A trailing window is the difference of two running totals, so its cost does not depend on how many rows it contains.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import zero_if_null
from riskloom.functions.dates import slot_start
from riskloom.operators.ordered import (
    CombinableAggregate,
    merge_preceding_blocks,
    max_aggregate,
    min_aggregate,
    sum_aggregate,
    with_lag_and_lead,
)
from riskloom.operators.skew import BLOCK_COLUMN, HotKeys, find_hot_keys, salted_join
from riskloom.scratch import materialize

# Running totals, keyed by their lag behind the current row in microseconds, then by output column name.
LaggedTotals = Mapping[int, Mapping[str, CombinableAggregate]]


def with_lagged_totals(
    rows: DataFrame, hot: HotKeys, time_col: str, totals: LaggedTotals
) -> DataFrame:
    """Add per-key running totals, each over the rows at or before the current row's timestamp minus its lag."""
    timestamped_df = rows.withColumn("_at", F.unix_micros(time_col))
    totals_df = _with_window_totals(
        timestamped_df.filter(~hot.holds), hot.columns, totals
    )
    if hot:
        totals_df = totals_df.unionByName(
            _compute_hot_key_totals(
                materialize(timestamped_df.filter(hot.holds)), hot, totals
            )
        )
    return totals_df.drop("_at")


def _flatten_totals(totals: LaggedTotals) -> dict[str, CombinableAggregate]:
    return {
        name: total
        for totals_by_name in totals.values()
        for name, total in totals_by_name.items()
    }


def _map_total_values(
    totals: LaggedTotals, value_fn: Callable[[int, str, Column], Column]
) -> LaggedTotals:
    """Return the totals with each input expression replaced by `value_fn(lag, name, value)`."""
    return {
        lag: {
            name: replace(total, value=value_fn(lag, name, total.value))
            for name, total in totals_by_name.items()
        }
        for lag, totals_by_name in totals.items()
    }


def _with_window_totals(
    rows: DataFrame, partition_cols: Sequence[str], totals: LaggedTotals
) -> DataFrame:
    window_spec = Window.partitionBy(*partition_cols).orderBy("_at")
    return rows.withColumns(
        {
            name: total.aggregate(total.value).over(
                window_spec.rangeBetween(Window.unboundedPreceding, -lag)
            )
            for lag, totals_by_name in totals.items()
            for name, total in totals_by_name.items()
        }
    )


def _compute_hot_key_totals(
    rows: DataFrame, hot: HotKeys, totals: LaggedTotals
) -> DataFrame:
    """Compute hot key totals, pre-aggregating if many rows share a timestamp, since time blocks cannot split them."""
    keyed_df = rows.withColumn("_instant", F.struct(*hot.columns, "_at"))
    totals_by_name = _flatten_totals(totals)
    hot_timestamps = find_hot_keys(keyed_df, "_instant")
    if not hot_timestamps:
        return _compute_totals_by_time_block(rows, hot, totals)
    agg_exprs = (
        total.aggregate(total.value).alias(name)
        for name, total in totals_by_name.items()
    )
    aggregated_df = materialize(
        keyed_df.groupBy("_instant").agg(*agg_exprs).select("*", "_instant.*")
    )
    totals_df = _compute_totals_by_time_block(
        aggregated_df,
        hot,
        _map_total_values(totals, lambda _lag, name, _value: F.col(name)),
    )
    fact_df = keyed_df.drop(*totals_by_name)
    lookup_df = totals_df.select("_instant", *totals_by_name)
    return salted_join(
        fact_df, lookup_df, ["_instant"], hot_timestamps, F.struct(*fact_df.columns)
    ).drop("_instant")


def _compute_totals_by_time_block(
    rows: DataFrame, hot: HotKeys, totals: LaggedTotals
) -> DataFrame:
    """Split rows into blocks at timestamp quantiles and compute their running totals in parallel.

    For each lag, a row starts contributing in the block that contains its timestamp plus the lag. It is replicated
    to that block in addition to its own, and later blocks include it through that block's total.
    """
    quantiles = rows.approxQuantile(
        "_at", [block / hot.blocks for block in range(1, hot.blocks)], 0.25 / hot.blocks
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    shifted_cols = {lag: f"_from{lag}" for lag in {0, *totals}}
    block_cols = {lag: f"_in{lag}" for lag in shifted_cols}
    bucketizer = Bucketizer(
        splitsArray=[splits] * len(block_cols),
        inputCols=[*shifted_cols.values()],
        outputCols=[*block_cols.values()],
    )
    bucketed_df = bucketizer.transform(
        rows.withColumns(
            {column: F.col("_at") + lag for lag, column in shifted_cols.items()}
        )
    )
    replicated_df = bucketed_df.withColumn(
        BLOCK_COLUMN,
        F.explode(F.array_distinct(F.array(*block_cols.values()).cast("array<int>"))),
    )
    block_totals = _map_total_values(
        totals,
        lambda lag, _name, value: F.when(
            F.col(block_cols[lag]) == F.col(BLOCK_COLUMN), value
        ),
    )
    partial_df = _with_window_totals(
        replicated_df, [*hot.columns, BLOCK_COLUMN], block_totals
    ).filter(F.col(block_cols[0]) == F.col(BLOCK_COLUMN))
    return merge_preceding_blocks(
        partial_df, replicated_df, hot, _flatten_totals(block_totals)
    ).drop(*shifted_cols.values(), *block_cols.values())


def with_totals_as_of(
    left_df: DataFrame,
    left_time_col: str,
    events_df: DataFrame,
    event_time_col: str,
    hot: HotKeys,
    totals: LaggedTotals,
) -> DataFrame:
    """Add to each left row the totals over its key's events as of its timestamp minus each total's lag.

    With `max_aggregate(struct(time, ...))` as the total, this is an as-of join. Totals are null if no events match.
    """
    event_totals = _map_total_values(
        totals, lambda _lag, _name, value: F.when(F.isnull("_reader"), value)
    )
    probe_df = left_df.select(
        *hot.columns,
        F.col(left_time_col).alias(event_time_col),
        F.struct("*").alias("_reader"),
    )
    totals_df = with_lagged_totals(
        events_df.unionByName(probe_df, allowMissingColumns=True),
        hot,
        event_time_col,
        event_totals,
    )
    return totals_df.filter(F.isnotnull("_reader")).select(
        "_reader.*", *_flatten_totals(totals)
    )


def with_trailing_window_stats(
    left_df: DataFrame,
    left_time_col: str,
    events_df: DataFrame,
    event_time_col: str,
    hot: HotKeys,
    window_micros: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """For each left row at time `t`, aggregate its key's events in the window `(t - window_micros, t]`.

    Adds `window_count`, `window_first`, `window_last` and the named sums. Rows with an empty window are dropped.
    """
    event_time = F.col(event_time_col)
    values = {"window_count": F.lit(1), **sums}
    running_sums = {name: sum_aggregate(value) for name, value in values.items()}
    expired_sums = {
        f"_gone_{name}": sum_aggregate(value) for name, value in values.items()
    }
    totals = {
        0: {
            **running_sums,
            "window_first": min_aggregate(event_time),
            "window_last": max_aggregate(event_time),
        },
        window_micros: {
            **expired_sums,
            "_first_not_gone": max_aggregate(F.col("following")),
        },
    }
    with_next_df = with_lag_and_lead(events_df, hot, [event_time_col], event_time).drop(
        "previous"
    )
    return (
        with_totals_as_of(
            left_df, left_time_col, with_next_df, event_time_col, hot, totals
        )
        .withColumns(
            {
                name: zero_if_null(name) - zero_if_null(f"_gone_{name}")
                for name in values
            }
        )
        .withColumn("window_first", F.coalesce("_first_not_gone", "window_first"))
        .filter(F.col("window_count") > 0)
        .drop(*totals[window_micros])
    )


def flag_recent_event(
    left_df: DataFrame,
    left_time_col: str,
    events_df: DataFrame,
    event_time_col: str,
    hot: HotKeys,
    window_micros: int,
    flag_col: str,
) -> DataFrame:
    """Add `flag_col` to each left row at time `t`: whether its key has an event in `[t - window_micros, t]`.

    With time bucketed into slots of the window length, only the first event in the row's slot and the last event in
    the previous slot matter, so events are aggregated to one row per key and slot.
    """
    event_ts = F.unix_micros(event_time_col)
    left_ts = F.unix_micros(left_time_col)
    slot = F.col("_slot")
    event_slot = slot_start(event_ts, window_micros)
    slot_bounds_df = (
        events_df.withColumn(
            "_slot", F.explode(F.array(event_slot, event_slot + window_micros))
        )
        .groupBy(*hot.columns, "_slot")
        .agg(
            F.min(F.when(event_ts >= slot, event_ts)).alias("_first_inside"),
            F.max(F.when(event_ts < slot, event_ts)).alias("_last_before"),
        )
    )
    bucketed_df = left_df.withColumn("_slot", slot_start(left_ts, window_micros))
    has_recent_event = (F.col("_first_inside") <= left_ts) | (
        F.col("_last_before") >= left_ts - window_micros
    )
    return salted_join(
        bucketed_df, slot_bounds_df, [*hot.columns, "_slot"], hot, left_time_col
    ).select(
        *left_df.columns, F.coalesce(has_recent_event, F.lit(False)).alias(flag_col)
    )
