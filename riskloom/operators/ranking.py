"""First, last and top-N rows per group. Each task reduces its rows before the shuffle, so large groups are safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`."""
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def last_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_row_per_group(rows, keys, [F.desc(column) for column in order_by])


def most_frequent_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return an array of up to `n` non-null values per group, ordered by descending frequency, then ascending value.

    If `weight_col` is given, frequency is the sum of that column. Groups with only null values are omitted.
    """
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    counts_df = (
        rows.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_frequency"))
    )
    top_df = top_n_per_group(counts_df, keys, [F.desc("_frequency"), value_col], n)
    if n == 1:
        return top_df.select(*keys, F.array(value_col).alias(output_col))
    return top_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", value_col)))[value_col].alias(
            output_col
        )
    )


def mode(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the most frequent non-null value per group, breaking ties by the smallest value."""
    return most_frequent_per_group(rows, keys, value_col, 1, output_col).withColumn(
        output_col, F.col(output_col)[0]
    )
