"""Population stability index (PSI): the drift of a period's distribution from a baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import zero_if_null
from riskloom.operators.ordered import with_running_aggregates, sum_aggregate
from riskloom.operators.skew import HotKeys, find_hot_keys, salted_join
from riskloom.scratch import materialize

BINS = 10
MIN_BIN_PROPORTION = 0.0001


def population_stability_index(
    rows: DataFrame,
    series_col: str,
    period_col: str,
    value_col: str,
    is_baseline_col: str,
) -> DataFrame:
    """Compute `count` and `psi` per series and period, binning by the exact deciles of the series' baseline rows.

    The PSI is null for a series without baseline rows.
    """
    value_counts = materialize(
        rows.groupBy(series_col, period_col, value_col, is_baseline_col).count()
    )
    count = F.col("count")
    hot_keys = find_hot_keys(value_counts, series_col)
    edges = materialize(
        _distributed_decile_edges(
            value_counts.filter(is_baseline_col), hot_keys, value_col
        )
    )
    binned = salted_join(
        value_counts, edges, [series_col], hot_keys, value_col
    ).withColumn("bin", bin_index(value_col, F.col("edges")))
    expected = (
        binned.filter(is_baseline_col)
        .groupBy(series_col)
        .agg(bin_counts(count).alias("expected"))
    )
    observed = binned.groupBy(series_col, period_col).agg(
        F.sum(count).alias("count"), bin_counts(count).alias("observed")
    )
    psi_expr = psi(F.col("observed"), F.col("expected")).alias("psi")
    return observed.join(expected, series_col, "left").select(
        series_col, period_col, count, psi_expr
    )


def decile_edges(value_counts: DataFrame, value_col: str) -> list | None:
    """Return the exact deciles of a single series weighted by `count`, or None if it is empty."""
    series = value_counts.withColumn("series", F.lit(0))
    row = _distributed_decile_edges(
        series, find_hot_keys(series, "series"), value_col
    ).first()
    return row and row.edges


def bin_index(value_col: str, edges: Column) -> Column:
    """Return a value's bin index: the number of edges strictly below it."""
    return sum(
        (edges[index] < F.col(value_col)).cast("int") for index in range(BINS - 1)
    )


def bin_counts(weight: Column) -> Column:
    """Return an aggregate expression that sums `weight` per `bin` into an array."""
    return F.array(
        *(
            zero_if_null(F.sum(F.when(F.col("bin") == index, weight)))
            for index in range(BINS)
        )
    )


def psi(observed: Column, expected: Column) -> Column:
    """Compute the PSI between two `bin_counts` arrays."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    def to_proportions(counts: Column) -> Column:
        return F.transform(
            counts,
            lambda count: F.greatest(
                F.try_divide(count, sum_array(counts)), F.lit(MIN_BIN_PROPORTION)
            ),
        )

    terms = F.zip_with(
        to_proportions(observed),
        to_proportions(expected),
        lambda p, q: (p - q) * F.ln(p / q),
    )
    return sum_array(terms)


def _distributed_decile_edges(
    value_counts: DataFrame, hot_keys: HotKeys, value_col: str
) -> DataFrame:
    """Compute each series' deciles from its value counts without sorting a whole series in one task."""
    ranked = with_running_aggregates(
        value_counts, hot_keys, [value_col], {"rank": sum_aggregate(F.col("count"))}
    )
    sizes = materialize(
        value_counts.groupBy(*hot_keys.columns).agg(F.sum("count").alias("size"))
    )
    decile_conditions = (
        F.col("rank") * BINS >= F.col("size") * decile for decile in range(1, BINS)
    )
    edges = F.array(
        *(F.min(F.when(condition, F.col(value_col))) for condition in decile_conditions)
    )
    return (
        salted_join(ranked, sizes, hot_keys.columns, hot_keys, value_col)
        .groupBy(*hot_keys.columns)
        .agg(edges.alias("edges"))
    )
