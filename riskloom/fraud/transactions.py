"""Transaction validation, lateness thresholds and windowing shared by the fraud jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import MINUTE, SECOND, micros_between, window_start
from riskloom.operators.layout import TASK, day_sizes, dealt_by_day
from riskloom.operators.quality import Check, not_null
from riskloom.operators.skew import HotKeys, find_hot_keys
from riskloom.sources.schemas import required_columns

# Transactions queued within MAX_ON_TIME_DELAY are on time; those beyond ALLOWED_LATENESS are excluded from totals.
MAX_ON_TIME_DELAY = 45 * SECOND
ALLOWED_LATENESS = 5 * MINUTE

ALLOWED_LATENESS_CHECK = Check(
    "created_timestamp",
    "RANGE",
    f"unix_micros(created_timestamp) - unix_micros(transaction_timestamp) <= {ALLOWED_LATENESS}",
    "TOO_LATE",
)

# Minimum score for each severity level of an alert or velocity window.
LEVEL_THRESHOLDS = {"LOW": 0.3, "MEDIUM": 0.6, "HIGH": 0.8, "CRITICAL": 0.95}

WINDOW_KEYS = ("customer_id", "time_window_minutes", "window_start")


def ingestion_checks() -> tuple[Check, ...]:
    """Return the stream's null checks for `customer_id` and every column declared NOT NULL."""
    return not_null("customer_id", *required_columns("transaction_events"))


def arrival_delay() -> Column:
    """Return the microseconds between a transaction's event time and its first arrival in the queue."""
    return micros_between("transaction_timestamp", "created_timestamp")


def transaction_date() -> Column:
    return F.to_date("transaction_timestamp").alias("transaction_date")


def deduplicate_and_partition_by_day(
    transactions: DataFrame, *columns: str, sized_as: DataFrame | None = None
) -> DataFrame:
    """Select `columns` and `transaction_date`, then deduplicate redeliveries and repartition by day in one shuffle.

    Daily row counts are computed first. Pass `sized_as` to count the same transactions from a cheaper source.
    """
    daily_counts = day_sizes(
        transactions if sized_as is None else sized_as, transaction_date()
    )
    selected_df = transactions.select(*columns, transaction_date())
    return (
        dealt_by_day(
            selected_df, F.col("transaction_date"), "transaction_id", daily_counts
        )
        .distinct()
        .drop(TASK)
    )


def get_customer_transactions_and_hot_keys(
    transactions: DataFrame,
) -> tuple[DataFrame, HotKeys]:
    """Return the transactions with a non-null `customer_id` and the hot keys of that column."""
    customer_transactions = transactions.filter(F.isnotnull("customer_id"))
    return customer_transactions, find_hot_keys(customer_transactions, "customer_id")


def assign_tumbling_windows(
    transactions: DataFrame, window_minutes: Sequence[int]
) -> DataFrame:
    """Explode each transaction into one row per window duration and add its tumbling window start."""
    exploded_df = transactions.withColumn(
        "time_window_minutes", F.explode(F.lit(list(window_minutes)))
    )
    return exploded_df.withColumn(
        "window_start",
        window_start("transaction_timestamp", F.col("time_window_minutes")),
    )
