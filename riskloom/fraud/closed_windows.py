"""Append-only velocity windows for downstream consumers that cannot handle updates.

A window closes once the watermark (latest arrival time minus allowed lateness) passes its end, since any further
transaction for it would be too late. Every transaction is counted in a closed window, an open window or quarantine.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fraud import velocity
from riskloom.fraud.transactions import (
    ALLOWED_LATENESS,
    ALLOWED_LATENESS_CHECK,
    ingestion_checks,
    transaction_date,
)
from riskloom.functions.dates import MINUTE, window_start
from riskloom.operators.merge import union_by_name
from riskloom.operators.quality import (
    Check,
    filter_valid_rows,
    deduplicate_by_id,
    filter_invalid_rows,
)
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table, Warehouse, collect_distinct_dates
from riskloom.streaming.batches import Admitted, MicroBatch
from riskloom.streaming.pruning import matching
from riskloom.streaming.runner import StreamJob, run_stream

WINDOW_MINUTES = 60
NOT_IN_FUTURE_CHECK = Check(
    "transaction_timestamp",
    "RANGE",
    f"unix_micros(transaction_timestamp) - unix_micros(created_timestamp) <= {ALLOWED_LATENESS}",
    "AHEAD_OF_ARRIVAL",
)

JOURNAL = replace(
    velocity.JOURNAL,
    name="journals/closing_transactions",
    columns=f"{velocity.JOURNAL.columns}, created_timestamp timestamp, window_start timestamp, window_end timestamp",
    sort_by=("window_end",),
)
WINDOWS = Table(
    "closed_velocity_windows",
    """customer_id string, window_start timestamp, window_end timestamp, transaction_count bigint,
    total_amount decimal(25,2), unique_merchants bigint, window_date date, batch_id bigint""",
    keys=("customer_id", "window_start"),
    partition_by=("window_date",),
    sort_by=("customer_id",),
)
WINDOW_WATERMARK = Table("closed_velocity_clock", "time timestamp")
JOB = StreamJob(
    "velocity_closed_windows_stream",
    trigger="3 minutes",
    event_time="transaction_timestamp",
    watermark="45 seconds",
    output=WINDOWS,
    counters={"closed_transactions": "coalesce(sum(transaction_count), 0)"},
)


def aggregate_window_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate totals per customer and window. Pre-aggregating by merchant spreads hot customers across tasks."""
    window_keys = [*WINDOWS.keys, "window_end"]
    return (
        transactions.groupBy(*window_keys, "merchant_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("transaction_amount").alias("amount"),
        )
        .groupBy(*window_keys)
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
            F.count("merchant_id").alias("unique_merchants"),
        )
    )


def read_all_windows(warehouse: Warehouse) -> DataFrame:
    """Return closed windows and the current totals of open windows, with an `is_closed` flag."""
    closed_windows = warehouse.read(WINDOWS).drop("window_date", "batch_id")
    open_windows = aggregate_window_totals(
        _read_open_window_transactions(warehouse, warehouse.read(WINDOW_WATERMARK))
    )
    return union_by_name(
        [
            closed_windows.withColumn("is_closed", F.lit(True)),
            open_windows.withColumn("is_closed", F.lit(False)),
        ]
    )


def _get_watermark_filters(watermark: DataFrame) -> tuple[Column, Period]:
    """Return a predicate for windows ending before the watermark, and the date range covering the open windows."""
    watermark_micros, watermark_date = watermark.agg(
        F.unix_micros(F.max("time")), F.to_date(F.max("time"))
    ).first()
    if watermark_micros is None:
        return F.lit(False), Period()
    return F.col("window_end") < F.timestamp_micros(F.lit(watermark_micros)), Period(
        first=watermark_date
    ).with_history(1)


def _read_open_window_transactions(
    warehouse: Warehouse, watermark: DataFrame
) -> DataFrame:
    is_closed, open_period = _get_watermark_filters(watermark)
    return warehouse.read(JOURNAL, open_period).filter(~is_closed)


def _close_windows(batch: MicroBatch, admitted: Admitted) -> DataFrame:
    """Write windows that end before the watermark, and return new transactions whose window was already written.

    A late transaction still creates its window if it was never written, so a bad arrival timestamp far in the
    future cannot stall the output.
    """
    warehouse = batch.warehouse
    join_keys = list(WINDOWS.keys)
    previous_watermark = warehouse.read_version(WINDOW_WATERMARK, before=batch.batch_id)
    watermark_candidates = admitted.rows.select(
        F.timestamp_micros(F.unix_micros("created_timestamp") - ALLOWED_LATENESS)
    )
    warehouse.publish(
        WINDOW_WATERMARK,
        previous_watermark.union(watermark_candidates).agg(F.max("time").alias("time")),
        batch.batch_id,
    )

    is_closed, _ = _get_watermark_filters(warehouse.read(WINDOW_WATERMARK))
    pending_rows = _read_open_window_transactions(warehouse, previous_watermark).filter(
        F.col("batch_id") < batch.batch_id
    )
    closed_rows = materialize(admitted.rows.unionByName(pending_rows).filter(is_closed))
    affected_dates = collect_distinct_dates(closed_rows, "transaction_date")
    existing_windows = materialize(
        batch.state(
            WINDOWS,
            affected_dates,
            lambda stored: matching(stored, closed_rows, join_keys),
        )
    )
    new_windows = aggregate_window_totals(closed_rows).join(
        existing_windows, join_keys, "left_anti"
    )
    batch.append(
        WINDOWS,
        new_windows.withColumn("window_date", F.to_date("window_start")),
        affected_dates,
    )
    return closed_rows.join(existing_windows, join_keys, "left_semi").select(
        *velocity.INPUT_COLUMNS, "created_timestamp"
    )


def run_closed_windows(
    context: JobContext, window_minutes: int = WINDOW_MINUTES
) -> Report:
    """Write each customer's velocity windows once, as they close, and quarantine invalid or late transactions."""
    if velocity.MINUTES_PER_DAY % window_minutes:
        raise ValueError("the length of a window must divide a day")
    checks = (*ingestion_checks(), ALLOWED_LATENESS_CHECK, NOT_IN_FUTURE_CHECK)
    start = window_start("transaction_timestamp", window_minutes)
    window_bounds = {
        "window_start": start,
        "window_end": F.timestamp_micros(
            F.unix_micros(start) + window_minutes * MINUTE
        ),
    }

    def process_batch(batch: MicroBatch) -> None:
        valid_rows = deduplicate_by_id(
            filter_valid_rows(batch.rows, checks),
            *velocity.INPUT_COLUMNS,
            "created_timestamp",
            transaction_date(),
        )
        late_rows = _close_windows(
            batch,
            batch.admit(
                JOURNAL, valid_rows.withColumns(window_bounds), "transaction_timestamp"
            ),
        )
        rejected_rows = late_rows.withColumn("dq_errors", F.lit(["WINDOW_CLOSED"]))
        batch.quarantine(
            union_by_name([filter_invalid_rows(batch.rows, checks), rejected_rows])
        )

    return run_stream(
        context, JOB, context.source.stream("transaction_events"), process_batch
    )
