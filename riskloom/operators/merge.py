"""Join-based insert, update and upsert. Each takes the target table's rows and returns its new contents."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine DataFrames with disjoint columns and at most one row each into a single row."""
    combined = union_by_name(summaries)
    return combined.agg(*(F.max(column).alias(column) for column in combined.columns))


def require_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `rows` with a lazy uniqueness assertion that fails on evaluation if a key is duplicated."""
    key_count = F.count("*").over(Window.partitionBy(*keys))
    message = F.concat(
        F.lit("more than one update for key "), F.to_json(F.struct(*keys))
    )
    checked = rows.withColumn("_copies", key_count).filter(
        F.assert_true(F.col("_copies") == 1, message).isNull()
    )
    return checked.drop("_copies")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other`, using null-safe equality."""
    other_keys = other.select(*(F.col(key).alias(f"_stored_{key}") for key in keys))
    return rows.join(
        other_keys,
        [F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys],
        "left_anti",
    )


def insert_missing(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the rows whose key is not in `target`, leaving existing rows unchanged."""
    return target.unionByName(anti_join(rows, target, keys))


def update_from(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching `target` rows with the column values in `updates`, including nulls.

    No rows are inserted or deleted.
    """
    columns = [column for column in updates.columns if column not in keys]
    changes = require_unique(updates, keys).select(
        *keys, F.struct(*columns).alias("_new")
    )
    is_matched = F.isnotnull("_new")
    values = {
        column: F.when(is_matched, F.col("_new")[column]).otherwise(F.col(column))
        for column in columns
    }
    return (
        target.join(changes, list(keys), "left")
        .withColumns(values)
        .select(*target.columns)
    )


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `rows` into `target`, replacing rows with matching keys and inserting the rest."""
    return anti_join(target, rows, keys).unionByName(require_unique(rows, keys))
