"""Work queue jobs that claim pending transactions and mark them as processed once their results are written."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quality import filter_valid_rows, not_null
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.sinks.warehouse import Table, Warehouse
from riskloom.streaming.runner import run_foreach_batch

CLAIM_JOB_ID = "pending_queue_claim"
MARK_JOB_ID = "pending_queue_mark"
GRACE_MINUTES = 5

_ENTRY_SCHEMA = """transaction_id string, created_timestamp timestamp, process_flag string, processed_timestamp timestamp,
    created_date date"""
QUEUE = Table(
    "transaction_queue",
    _ENTRY_SCHEMA,
    keys=("transaction_id", "created_date"),
    partition_by=("created_date",),
)
CLAIMS = Table("claimed_transactions", _ENTRY_SCHEMA, keys=("transaction_id",))


def run_queue_claim(context: JobContext) -> Report:
    """Enqueue new transactions and snapshot pending rows to the claims table, leaving `process_flag` unchanged."""
    warehouse = context.warehouse
    valid_df = filter_valid_rows(
        context.source.stream("transaction_events"),
        not_null("transaction_id", "created_timestamp"),
    )
    entries = QUEUE.conform(
        valid_df.withColumn("created_date", F.to_date("created_timestamp"))
    )
    with context.ledger.run(CLAIM_JOB_ID) as report:
        run_foreach_batch(
            context,
            CLAIM_JOB_ID,
            None,
            entries,
            lambda batch_df, _: warehouse.append_new(QUEUE, batch_df.distinct()),
        )
        warehouse.publish(
            CLAIMS, warehouse.read(QUEUE).filter(F.col("process_flag") == "PENDING")
        )
        report.update(compute_counters(warehouse.read(CLAIMS)))
    return report


def run_queue_mark(
    context: JobContext, run_time: datetime, grace_minutes: float = GRACE_MINUTES
) -> Report:
    """Mark the latest claimed rows as processed at `run_time`. Rows within the grace period stay pending for the next claim."""
    with context.ledger.run(MARK_JOB_ID) as report:
        is_past_grace_period = F.col("created_timestamp") <= run_time - timedelta(
            minutes=grace_minutes
        )
        eligible_claims = context.warehouse.read(CLAIMS).filter(is_past_grace_period)
        status_updates = {
            "process_flag": F.lit("PROCESSED"),
            "processed_timestamp": F.lit(run_time),
        }
        context.warehouse.upsert(QUEUE, eligible_claims.withColumns(status_updates))
        report.update(compute_counters(eligible_claims))
    return report


def read_queue_state(warehouse: Warehouse) -> DataFrame:
    """Return each queued transaction with its processing status and whether it was in the latest claim."""
    claims = warehouse.read(CLAIMS).select(
        "transaction_id", F.lit(True).alias("claimed")
    )
    state = (
        warehouse.read(QUEUE)
        .join(claims, "transaction_id", "left")
        .fillna({"claimed": False})
    )
    return state.select(
        "transaction_id", "claimed", "process_flag", "processed_timestamp"
    )
