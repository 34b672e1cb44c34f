"""Fraud query entry points. Each takes a directory of input tables and returns a DataFrame.

Queries backed by a job run it to completion in a temporary warehouse and read its output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.fraud import (
    closed_windows,
    counters,
    distinct_estimates,
    error_monitor,
    late_data,
    prediction_monitor,
    rate_monitor,
    work_queue,
)
from riskloom.plans.context import JobContext
from riskloom.plans.defaults import DRIFT_CUTOFF, RUN_TIME, TRAINING_CUTOFF
from riskloom.scratch import materialize
from riskloom.sources.tables import Source
from riskloom.streaming.batches import read_current_rows


def _downcast_totals(rows: DataFrame, amount_col: str, *count_cols: str) -> DataFrame:
    """Cast totals to the standard output types. The velocity tables use wider types to avoid overflow."""
    target_types = {amount_col: "decimal(15,2)", **dict.fromkeys(count_cols, "int")}
    return rows.withColumns(
        {
            column: F.col(column).cast(data_type)
            for column, data_type in target_types.items()
        }
    )


def fraud_rate_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transaction stream's alert rate, error rate, maximum delay and breach flags per two-minute window."""
    context = JobContext.temporary(spark, sf_dir)
    rate_monitor.run_rate_monitor(context)
    return read_current_rows(context.warehouse, rate_monitor.RATES).drop(
        "window_date", "batch_id"
    )


def realtime_error_rate_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the input error rates of the velocity check and risk scoring jobs per trigger interval."""
    context = JobContext.temporary(spark, sf_dir)
    error_monitor.run_error_monitor(context)
    return read_current_rows(context.warehouse, error_monitor.RATES).drop(
        "window_date", "batch_id"
    )


def velocity_closed_windows_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's hourly velocity windows, both finalised and still open."""
    context = JobContext.temporary(spark, sf_dir)
    closed_windows.run_closed_windows(context)
    return closed_windows.read_all_windows(context.warehouse)


def velocity_late_correction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals before and after correction for velocity windows with late or dropped transactions."""
    context = JobContext.temporary(spark, sf_dir)
    late_data.run_late_correction(context)
    windows = read_current_rows(context.warehouse, late_data.WINDOWS)
    return windows.filter("late_count > 0 OR dropped_count > 0").drop(
        "window_date", "batch_id"
    )


def velocity_counters_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's 24-hour transaction counters, both expired and active."""
    context = JobContext.temporary(spark, sf_dir)
    counters.run_expiring_counters(context)
    return counters.read_all_counters(context.warehouse)


def velocity_distinct_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct customer and merchant counts per channel and sliding 24-hour window."""
    context = JobContext.temporary(spark, sf_dir)
    distinct_estimates.run_distinct_estimates(context)
    return context.warehouse.read(distinct_estimates.ESTIMATES).drop("window_date")


def pending_queue_claim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the queue state after claiming pending rows and marking those past the grace period as processed."""
    context = JobContext.temporary(spark, sf_dir)
    work_queue.run_queue_claim(context)
    work_queue.run_queue_mark(context, RUN_TIME)
    return work_queue.read_queue_state(context.warehouse)
