"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.scratch import materialize, new_scratch_path, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_ID = 2**63 - 1
FILTER_CELLS = 1 << 22
BLOOM_BITS_PER_VALUE = 4


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise `rows` in the shared checkpoint directory and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows.select("*"), path)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the DataFrame returned by `build` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return stored(build(), path)


def document_key() -> Column:
    """Return a sortable document key. Null ids sort last, and a text hash distinguishes documents that share an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    existing_names = " ".join(rows.columns).lower()
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = unused_column_name(rows)
    rows = rows.withColumn(struct_col, struct)
    return rows.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def transform_preserving_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that can read and modify only `input_cols`, and return exactly the original set of columns."""
    masked_names = [
        name if name in input_cols else f"_hidden{index}"
        for index, name in enumerate(rows.columns)
    ]
    return transform(rows.toDF(*masked_names)).select(*masked_names).toDF(*rows.columns)


def spread_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join, salting the hot keys in `facts`. Hot keys are detected by sampling, so materialise `facts` first."""
    return salted_join(facts, lookup, on, find_hot_keys(facts, *on), salt_by, how)


def bloom_prefilter(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Drop nearly all rows whose `column` value is not in `wanted`, without shuffling `rows`.

    Uses a blocked Bloom filter: each value hashes to a few bits in one of `FILTER_CELLS` 64-bit blocks, and only
    non-empty blocks are broadcast. Matching on the block alone would make the false positive rate grow with the number
    of values in `wanted`.
    """
    block = F.pmod(F.hash(column), F.lit(FILTER_CELLS))
    digest = F.xxhash64(column)
    bit_positions = (
        F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BLOOM_BITS_PER_VALUE)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    blocks = wanted.groupBy(block.alias("_cell")).agg(F.bit_or(bitmask).alias("_bits"))
    might_contain = (block == F.col("_cell")) & (
        F.bitwise_not("_bits").bitwiseAND(bitmask) == 0
    )
    return rows.join(F.broadcast(blocks), might_contain, "left_semi")


def join_lookup_struct(
    rows: DataFrame, key: Column, lookup: DataFrame, salt_by: Column | None = None
) -> tuple[DataFrame, str]:
    """Left-join `lookup` on `key` as a single struct column, and return the result and that column's generated name.

    The struct is null for unmatched rows. If `salt_by` is given, hot keys are salted by that value.
    """
    key_col = unused_column_name(rows)
    keyed = rows.withColumn(key_col, key)
    struct_col = unused_column_name(keyed)
    lookup_structs = lookup.select(
        F.col("key").alias(key_col),
        F.struct(*lookup.drop("key").columns).alias(struct_col),
    )
    if salt_by is None:
        return keyed.join(lookup_structs, key_col, "left").drop(key_col), struct_col
    return (
        salted_join(
            keyed, lookup_structs, [key_col], find_hot_keys(keyed, key_col), salt_by
        ).drop(key_col),
        struct_col,
    )


def with_exclusive_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a column for each of `amounts` with its sum over the preceding rows that have the same (non-null) keys.

    Rows are range-partitioned evenly and each partition is summed independently, so no task has to process an entire
    key. Only the subtotals, one per partition and key, are sorted across partitions.
    """
    partitioned = stored(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )

    def sum_preceding(amount: Column, window: Window) -> Column:
        return F.coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    global_window = Window.partitionBy(*keys).orderBy("range")
    local_window = Window.partitionBy(*keys, "range").orderBy(*order_by)
    subtotals = partitioned.groupBy(*keys, "range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        *keys,
        "range",
        *(sum_preceding(F.col(name), global_window).alias(name) for name in amounts),
    )
    prefix_sums = {
        name: F.col(name) + sum_preceding(amount, local_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(offsets, [*keys, "range"])
        .withColumns(prefix_sums)
        .drop("range")
    )
