"""Lookups against `reference_data`, where codes are unique within each kind.

The joins have no broadcast hint: Spark auto-broadcasts the lookup tables based on file size, and falls back to a
shuffle join with skew handling if they exceed the broadcast threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def codes(reference_df: DataFrame, kind: str) -> DataFrame:
    return reference_df.filter(F.col("kind") == kind)


def flag_lookup_matches(
    rows: DataFrame, column: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether `column` matches a code in the lookup table."""
    joined_df = rows.join(
        lookup_df.select(F.col("code").alias("_code")),
        F.col(column) == F.col("_code"),
        "left",
    )
    return joined_df.withColumn(flag_col, F.col("_code").isNotNull()).drop("_code")


def categorize(
    rows: DataFrame, column: str, lookup_df: DataFrame, category_col: str, default: str
) -> DataFrame:
    """Look up the category for `column` and add it as `category_col`, using `default` if there is none."""
    mapping_df = lookup_df.select(
        F.col("code").alias("_code"), F.col("category").alias(category_col)
    )
    return (
        rows.join(mapping_df, F.col(column) == F.col("_code"), "left")
        .fillna({category_col: default})
        .drop("_code")
    )
