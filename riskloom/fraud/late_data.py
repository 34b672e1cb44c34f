"""Late data handling: route late transactions to side outputs, correct their windows and count dropped ones."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.fraud import velocity
from riskloom.fraud.transactions import (
    ALLOWED_LATENESS,
    MAX_ON_TIME_DELAY,
    WINDOW_KEYS,
    arrival_delay,
    assign_tumbling_windows,
    ingestion_checks,
    get_customer_transactions_and_hot_keys,
    deduplicate_and_partition_by_day,
)
from riskloom.functions.arithmetic import from_cents, to_cents
from riskloom.functions.grading import first_matching_label
from riskloom.operators.layout import day_sizes, dealt_by_day
from riskloom.operators.quality import filter_valid_rows, filter_invalid_rows
from riskloom.operators.skew import HotKeys, transform_with_skew_split
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.sinks.warehouse import Table
from riskloom.streaming.batches import Admitted, MicroBatch
from riskloom.streaming.runner import StreamJob, run_stream

_ROUTED_JOURNAL = replace(
    velocity.JOURNAL,
    columns=f"{velocity.JOURNAL.columns}, created_timestamp timestamp, arrival string",
)
TABLES_BY_ARRIVAL = {
    "ON_TIME": replace(_ROUTED_JOURNAL, name="journals/on_time_transactions"),
    "LATE": replace(_ROUTED_JOURNAL, name="late_transactions"),
    "DROPPED": replace(_ROUTED_JOURNAL, name="dropped_transactions"),
}
WINDOWS = Table(
    "corrected_velocity_windows",
    """customer_id string, time_window_minutes int, window_start timestamp, on_time_count bigint, late_count bigint,
    dropped_count bigint, on_time_amount decimal(25,2), corrected_amount decimal(25,2), window_date date,
    batch_id bigint""",
    keys=WINDOW_KEYS,
    partition_by=("window_date",),
    sort_by=("customer_id",),
)
MERGE_AGGREGATIONS = dict.fromkeys(
    [
        "on_time_count",
        "late_count",
        "dropped_count",
        "on_time_amount",
        "corrected_amount",
    ],
    F.sum,
)
JOB = StreamJob(
    "velocity_late_correction",
    trigger="3 minutes",
    event_time="transaction_timestamp",
    watermark="45 seconds",
    output=WINDOWS,
    counters={
        "corrected_windows": "count_if(late_count > 0)",
        "incomplete_windows": "count_if(dropped_count > 0)",
    },
)


def with_arrival_status(transactions: DataFrame) -> DataFrame:
    """Add the `arrival` column: ON_TIME, LATE, or DROPPED if the delay exceeds the allowed lateness."""
    delay = arrival_delay()
    arrival = first_matching_label(
        {"ON_TIME": delay <= MAX_ON_TIME_DELAY, "LATE": delay <= ALLOWED_LATENESS},
        "DROPPED",
    )
    return transactions.withColumn("arrival", arrival)


def build_corrected_windows(transactions: DataFrame) -> DataFrame:
    """Compute transaction counts by arrival status, and on-time and corrected amounts, per velocity window."""
    arrival, cents = F.col("arrival"), F.col("cents")

    def aggregate_windows(df: DataFrame, _hot_keys: HotKeys) -> DataFrame:
        return (
            assign_tumbling_windows(
                df.withColumn("cents", to_cents("transaction_amount")),
                velocity.WINDOW_MINUTES,
            )
            .groupBy(*WINDOW_KEYS)
            .agg(
                F.count_if(arrival == "ON_TIME").alias("on_time_count"),
                F.count_if(arrival == "LATE").alias("late_count"),
                F.count_if(arrival == "DROPPED").alias("dropped_count"),
                from_cents(
                    F.sum(F.when(arrival == "ON_TIME", cents).otherwise(0))
                ).alias("on_time_amount"),
                from_cents(
                    F.sum(F.when(arrival != "DROPPED", cents).otherwise(0))
                ).alias("corrected_amount"),
            )
        )

    customer_transactions, hot_keys = get_customer_transactions_and_hot_keys(
        transactions
    )
    return transform_with_skew_split(
        customer_transactions, hot_keys, aggregate_windows
    ).withColumn("window_date", F.to_date("window_start"))


def run_late_correction(context: JobContext) -> Report:
    """Route transactions to side outputs by lateness and update each window's on-time and corrected totals."""
    checks = ingestion_checks()

    def process_batch(batch: MicroBatch) -> None:
        transactions = with_arrival_status(filter_valid_rows(batch.rows, checks))

        def route_by_arrival(arrival: str) -> Admitted:
            filtered_df = transactions.filter(F.col("arrival") == arrival)
            deduplicated_df = deduplicate_and_partition_by_day(
                filtered_df, *velocity.INPUT_COLUMNS, "created_timestamp", "arrival"
            )
            return batch.admit(
                TABLES_BY_ARRIVAL[arrival],
                deduplicated_df,
                "transaction_timestamp",
                by_day=True,
            )

        *routed, _ = context.together(
            *(partial(route_by_arrival, arrival) for arrival in TABLES_BY_ARRIVAL),
            lambda: batch.quarantine(filter_invalid_rows(batch.rows, checks)),
        )
        ingested = Admitted.combine(routed)
        windows = batch.with_earlier_totals(
            WINDOWS,
            build_corrected_windows(ingested.rows),
            ingested.days,
            MERGE_AGGREGATIONS,
        )
        repartitioned_df = dealt_by_day(
            windows,
            F.col(WINDOWS.day),
            "customer_id",
            day_sizes(ingested.rows, "transaction_date"),
        )
        batch.revise(WINDOWS, repartitioned_df, ingested.days, by_day=True)

    return run_stream(
        context, JOB, context.source.stream("transaction_events"), process_batch
    )
