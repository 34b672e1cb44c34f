"""Data skew handling: detect hot keys that are too large for one task and distribute their rows across tasks.

Which keys are classified as hot affects only the partitioning, never the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.riskloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000
SAMPLES_PER_HOT_KEY = 200
MAX_HOT_KEYS = 10_000
MAX_BLOCKS = 20_000
ROWS_PER_BLOCK = 1_000_000
ROWS_PER_TASK = 150_000
BLOCK_COLUMN = "_block"


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The values of `columns` that have more of `rows` than `spark.riskloom.hotKeyRows`; none if `rows` is None.

    They are estimated from a sample when first needed. Only the `MAX_HOT_KEYS` largest are fetched, so any other
    key holds less than one part in `MAX_HOT_KEYS` of the rows.
    """

    columns: tuple[str, ...]
    rows: DataFrame | None = None

    @cached_property
    def _estimates(self) -> dict[int | None, int]:
        """Estimated row counts by hot key hash, with the grand total under None if it reaches the hot key threshold."""
        if self.rows is None:
            return {}
        threshold = int(
            self.rows.sparkSession.conf.get(
                HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)
            )
        )
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
        sample_df = self.rows.select(*self.columns).sample(fraction, seed=1)
        counts_df = (
            sample_df.select(F.xxhash64(*self.columns).alias("key"))
            .rollup("key")
            .count()
        )
        top_df = (
            counts_df.filter(F.col("count") >= threshold * fraction)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS + 1)
        )
        return {key: round(count / fraction) for key, count in top_df.collect()}

    @cached_property
    def sizes(self) -> dict[int, int]:
        """The estimated row count of each hot key, by key hash."""
        return {key: count for key, count in self._estimates.items() if key is not None}

    @property
    def ordinary_rows(self) -> int:
        """The estimated total row count of non-hot keys, or 0 if the table is too small to have a hot key."""
        return max(0, self._estimates.get(None, 0) - sum(self.sizes.values()))

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def blocks(self) -> int:
        """The number of partitions to distribute hot key rows across."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(
            MAX_BLOCKS, max(2 * parallelism, sum(self.sizes.values()) // ROWS_PER_BLOCK)
        )

    @property
    def holds(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        if not self:
            return F.lit(False)
        return F.expr(
            f"xxhash64({', '.join(self.columns)}) IN ({', '.join(f'{key}L' for key in self.sizes)})"
        )

    def refined(self, rows: DataFrame, *columns: str) -> "HotKeys":
        """Return the hot keys after extending the key with `columns`. A composite key is hot only if its prefix is."""
        return HotKeys(
            (*self.columns, *columns), rows.filter(self.holds) if self else None
        )


def find_hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Return a DataFrame's hot keys. Estimation reads the key columns, so pass rows close to the source scan."""
    return HotKeys(columns, rows)


def transform_with_skew_split(
    rows: DataFrame, hot: HotKeys, transform: Callable[[DataFrame, HotKeys], DataFrame]
) -> DataFrame:
    """Apply `transform` to hot and non-hot keys separately. All of its groupings must include the key.

    Non-hot keys are shuffled once and every step reuses that partitioning; `transform` gets an empty `HotKeys`.
    Hot keys are not repartitioned, so each step can partially aggregate or split them.
    """
    partitioned_df = repartition_by_row_count(
        rows.filter(~hot.holds), hot.ordinary_rows, *hot.columns
    )
    non_hot_df = transform(partitioned_df, HotKeys(hot.columns))
    return (
        non_hot_df.unionByName(transform(rows.filter(hot.holds), hot))
        if hot
        else non_hot_df
    )


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition up to `count` rows by non-hot keys, targeting at most `ROWS_PER_TASK` rows per partition.

    Spark would size partitions by compressed shuffle bytes, but downstream steps multiply the rows and hold
    several hash tables and sort buffers at once, which takes many times more memory.
    """
    if count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        parallelism * math.ceil(count / (parallelism * ROWS_PER_TASK)), *keys
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's size for the rows is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot: HotKeys,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join without sending all of a hot key's fact rows to one task.

    The lookup table is broadcast if it is small enough. Otherwise a hot key's fact rows are salted with the hash of
    `salt_by` and its lookup rows are replicated once per salt value.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(on), how)
    if not hot:
        return fact_df.join(lookup_df, list(on), how)
    salt = F.pmod(F.hash(salt_by), F.lit(hot.blocks))
    max_salt = hot.blocks - 1
    salted_df = fact_df.withColumn("_salt", F.when(hot.holds, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(hot.holds, max_salt).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def assign_range_blocks(
    rows: DataFrame, hot: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Add `BLOCK_COLUMN`, which splits each hot key's ordered rows into consecutive blocks and is 0 for other keys.

    Range partitioning balances the blocks regardless of the data distribution. Its bounds are sampled, so the
    result is materialized to keep block IDs stable across reads.
    """
    non_hot_df = rows.filter(~hot.holds).withColumn(BLOCK_COLUMN, F.lit(0))
    if not hot:
        return non_hot_df
    partitioned_df = rows.filter(hot.holds).repartitionByRange(
        hot.blocks, *hot.columns, *order_by
    )
    return non_hot_df.unionByName(
        materialize(partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id()))
    )
