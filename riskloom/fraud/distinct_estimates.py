"""Distinct customers and merchants per channel in sliding windows, estimated with HyperLogLog sketches.

Sketches are stored per channel and two-hour pane. A window is the union of its twelve panes, so each transaction
updates one pane instead of twelve windows. Each batch's sketches are merged into the stored ones, which keeps the
streaming query stateless and makes it idempotent for duplicate transactions and replayed batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import window_start
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table, collect_distinct_dates
from riskloom.streaming.batches import expand_dates
from riskloom.streaming.runner import run_foreach_batch

JOB_ID = "velocity_distinct_estimates"
WINDOW_MINUTES = 1440
SLIDE_MINUTES = 120

# 2 ** 14 buckets: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

PANES = Table(
    "channel_sketches",
    "channel string, pane_start timestamp, customers binary, merchants binary, last_seen timestamp, pane_date date",
    keys=("channel", "pane_start"),
    partition_by=("pane_date",),
)
ESTIMATES = Table(
    "channel_distinct_estimates",
    """channel string, window_start timestamp, unique_customers bigint, unique_merchants bigint, last_seen timestamp,
    window_date date""",
    keys=("channel", "window_start"),
    partition_by=("window_date",),
)


def build_pane_sketches(transactions: DataFrame) -> DataFrame:
    """Build customer and merchant HyperLogLog sketches per channel and pane."""
    return (
        transactions.filter(F.isnotnull("transaction_timestamp"))
        .groupBy(
            "channel",
            window_start("transaction_timestamp", SLIDE_MINUTES).alias("pane_start"),
        )
        .agg(
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("merchant_id", SKETCH_BITS).alias("merchants"),
            F.max("transaction_timestamp").alias("last_seen"),
        )
        .withColumn("pane_date", F.to_date("pane_start"))
    )


def merge_pane_sketches(panes: DataFrame) -> DataFrame:
    return panes.groupBy(*PANES.keys, "pane_date").agg(
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("merchants").alias("merchants"),
        F.max("last_seen").alias("last_seen"),
    )


def compute_sliding_estimates(panes: DataFrame) -> DataFrame:
    """Estimate distinct counts for every sliding window that contains at least one of the panes."""
    window = F.window(
        "pane_start", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )
    return panes.groupBy("channel", window).agg(
        F.col("window.start").alias("window_start"),
        F.to_date("window.start").alias("window_date"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("unique_merchants"),
        F.max("last_seen").alias("last_seen"),
    )


def run_distinct_estimates(context: JobContext) -> Report:
    """Estimate distinct customers and merchants per channel over sliding 24-hour windows of the transaction stream."""
    warehouse = context.warehouse

    def process_batch(transactions: DataFrame, _batch_id: int) -> None:
        warehouse.finish_swaps(PANES)
        new_panes = materialize(build_pane_sketches(transactions))
        pane_dates = collect_distinct_dates(new_panes, "pane_date")
        warehouse.upsert(
            PANES,
            merge_pane_sketches(
                new_panes.unionByName(warehouse.read(PANES, pane_dates))
            ),
        )
        window_dates = expand_dates(pane_dates, before=1, after=0)
        estimates = compute_sliding_estimates(
            warehouse.read(PANES, expand_dates(window_dates, before=0, after=1))
        )
        warehouse.upsert(
            ESTIMATES, estimates.filter(F.col("window_date").isin(window_dates))
        )

    with context.ledger.run(JOB_ID) as report:
        columns = "channel", "transaction_timestamp", "customer_id", "merchant_id"
        run_foreach_batch(
            context,
            JOB_ID,
            "3 minutes",
            context.source.stream("transaction_events").select(*columns),
            process_batch,
        )
        report.update(compute_counters(warehouse.read(ESTIMATES)))
    return report
