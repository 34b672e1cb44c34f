"""Fixed-length time windows (spans), each starting at a key's first event after the previous span has ended."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import slot_start
from riskloom.operators.merge import union_by_name
from riskloom.operators.ordered import max_aggregate
from riskloom.operators.ranking import top_n_per_group
from riskloom.operators.skew import HotKeys
from riskloom.operators.temporal import with_totals_as_of
from riskloom.scratch import materialize

INSTANTS_PER_LAP = 1000


def with_span_start(
    events_df: DataFrame, hot: HotKeys, time_col: str, length: int, name: str
) -> DataFrame:
    """Add column `name` with the start time of each event's span of `length` microseconds. Keys must be non-null."""
    timestamps_df = events_df.select(*hot.columns, F.unix_micros(time_col).alias("at"))
    non_hot_df = timestamps_df.filter(~hot.holds).repartition(*hot.columns)
    partial_dfs = [
        non_hot_df.groupBy(*hot.columns).agg(
            _collect_span_starts(length).alias("opened")
        )
    ]
    if hot:
        partial_dfs += _find_hot_key_span_starts(
            timestamps_df.filter(hot.holds), hot, length
        )
    starts_df = union_by_name(partial_dfs).select(
        *hot.columns, F.explode("opened").alias("at")
    )
    starts_df = starts_df.withColumn("at", F.timestamp_micros("at"))
    return with_totals_as_of(
        events_df,
        time_col,
        starts_df,
        "at",
        hot,
        {0: {name: max_aggregate(F.col("at"))}},
    )


def _collect_span_starts(length: int) -> Column:
    """Return an aggregate expression that collects the timestamps in a group that start a span."""

    def append_if_new_span(starts: Column, ts: Column) -> Column:
        return F.when(
            ts < F.try_element_at(starts, F.lit(-1)) + length, starts
        ).otherwise(F.array_append(starts, ts))

    return F.aggregate(
        F.sort_array(F.collect_list("at")),
        F.array().cast("array<bigint>"),
        append_if_new_span,
    )


def _find_hot_key_span_starts(
    timestamps_df: DataFrame, hot: HotKeys, length: int
) -> list[DataFrame]:
    """Find the span starts of keys with too many timestamps to scan in one task.

    Time is split into buckets of one span length, aligned to a known span start. A hot key starts its next span soon
    after the previous one ends, so starts stay near the beginning of a bucket and only each bucket's earliest
    timestamps are scanned. The result is exact up to the first truncated bucket that yields no span start. The next
    iteration realigns the buckets to the last start before that bucket, which guarantees progress.
    """
    keys = list(hot.columns)
    ts = F.col("at")
    origin = F.col("origin")
    timestamps_df = materialize(timestamps_df.distinct())
    origins_df = timestamps_df.groupBy(*keys).agg(F.min(ts).alias("origin"))
    partial_dfs = []
    while True:
        remaining_df = timestamps_df.join(F.broadcast(origins_df), keys).filter(
            ts >= origin
        )
        bucketed_df = remaining_df.withColumn("lap", slot_start(ts - origin, length))
        earliest_df = top_n_per_group(
            bucketed_df, [*keys, "lap"], [ts], INSTANTS_PER_LAP
        )
        candidates_df = earliest_df.groupBy(*keys, origin).agg(
            _collect_span_starts(length).alias("opened"),
            F.collect_list(
                F.when(F.col("rank") == INSTANTS_PER_LAP, F.col("lap"))
            ).alias("cut_short"),
        )
        start_buckets = F.transform(
            "opened", lambda start: slot_start(start - origin, length)
        )
        cutoff_df = candidates_df.withColumn(
            "doubt_from",
            origin + F.array_min(F.array_except("cut_short", start_buckets)),
        )
        confirmed_starts = F.filter(
            "opened",
            lambda start: F.isnull("doubt_from") | (start < F.col("doubt_from")),
        )
        partial_dfs.append(
            materialize(
                cutoff_df.select(*keys, confirmed_starts.alias("opened"), "doubt_from")
            )
        )
        origins_df = (
            partial_dfs[-1]
            .filter(F.isnotnull("doubt_from"))
            .select(*keys, F.array_max("opened").alias("origin"))
        )
        if origins_df.isEmpty():
            return partial_dfs
