"""Per-customer running counters with a 24-hour event-time TTL, measured from when each counter opens."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.fraud import velocity
from riskloom.fraud.transactions import (
    ALLOWED_LATENESS,
    ALLOWED_LATENESS_CHECK,
    ingestion_checks,
    get_customer_transactions_and_hot_keys,
    transaction_date,
)
from riskloom.functions.dates import DAY
from riskloom.operators.merge import anti_join, union_by_name
from riskloom.operators.quality import (
    filter_valid_rows,
    deduplicate_by_id,
    filter_invalid_rows,
    split,
)
from riskloom.operators.spans import with_span_start
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table, Warehouse
from riskloom.streaming.batches import Admitted, MicroBatch, read_current_rows
from riskloom.streaming.pruning import matching
from riskloom.streaming.runner import StreamJob, run_stream

COUNTER_TTL = DAY

JOURNAL = replace(velocity.JOURNAL, name="journals/counted_transactions")
COUNTERS = Table(
    "velocity_counters",
    """customer_id string, opened_at timestamp, expires_at timestamp, last_seen timestamp, transaction_count bigint,
    total_amount decimal(25,2)""",
    keys=("customer_id", "opened_at"),
)
LIVE = Table(
    "live_velocity_counters",
    f"{COUNTERS.columns}, opened_date date, retracted boolean, batch_id bigint",
    keys=COUNTERS.keys,
    partition_by=("opened_date",),
    sort_by=("customer_id",),
)
EXPIRED = replace(LIVE, name="expired_velocity_counters")
STATE_TABLES = (EXPIRED, LIVE)
CLOCK = Table("velocity_counter_clock", "now timestamp")
JOB = StreamJob(
    "velocity_counters_expiry",
    trigger="3 minutes",
    event_time="transaction_timestamp",
    watermark="45 seconds",
    output=EXPIRED,
)


def build_expiring_counters(transactions: DataFrame) -> DataFrame:
    """Aggregate distinct transactions into counters. The first transaction at or after expiry opens a new counter."""
    customer_transactions, hot_keys = get_customer_transactions_and_hot_keys(
        transactions
    )
    counter_inputs = customer_transactions.select(
        "customer_id", "transaction_timestamp", "transaction_amount"
    )
    return COUNTERS.conform(
        with_span_start(
            counter_inputs, hot_keys, "transaction_timestamp", COUNTER_TTL, "opened_at"
        )
        .groupBy("customer_id", "opened_at")
        .agg(
            F.timestamp_micros(F.unix_micros("opened_at") + COUNTER_TTL).alias(
                "expires_at"
            ),
            F.max("transaction_timestamp").alias("last_seen"),
            F.count("*").alias("transaction_count"),
            F.sum("transaction_amount").alias("total_amount"),
        )
    )


def read_all_counters(warehouse: Warehouse) -> DataFrame:
    """Return both expired and live counters."""
    return COUNTERS.conform(
        union_by_name(read_current_rows(warehouse, table) for table in (EXPIRED, LIVE))
    )


def _recompute_counters(
    admitted: Admitted, stored: DataFrame, lookback_period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return the stored counters invalidated by the new transactions, and their recomputed replacements.

    A late transaction can open a counter earlier and shift all subsequent ones. Each customer is therefore recomputed
    from their earliest new transaction, or from the start of the counter that contains it.
    """
    earliest_new = admitted.rows.groupBy("customer_id").agg(
        F.min("transaction_timestamp").alias("since")
    )
    stale = materialize(
        stored.join(earliest_new, "customer_id").filter(
            F.col("expires_at") > F.col("since")
        )
    )
    replay_starts = stale.groupBy("customer_id").agg(F.min("opened_at").alias("since"))
    prior_transactions = admitted.earlier(lookback_period).join(
        materialize(replay_starts), "customer_id"
    )
    prior_transactions = prior_transactions.filter(
        F.col("transaction_timestamp") >= F.col("since")
    ).drop("since")
    return stale.drop("since"), build_expiring_counters(
        materialize(admitted.rows.unionByName(prior_transactions))
    )


def _update_counter_state(batch: MicroBatch, admitted: Admitted) -> None:
    """Apply new transactions, then move counters past their TTL and allowed lateness from `LIVE` to `EXPIRED`.

    Only counters for this batch's customers and counters that expired since the previous batch are written.
    """
    warehouse = batch.warehouse
    event_times = warehouse.read_version(CLOCK, before=batch.batch_id).union(
        admitted.rows.select("transaction_timestamp")
    )
    max_event_micros, min_event_date = event_times.agg(
        F.unix_micros(F.max("now")), F.to_date(F.min("now"))
    ).first()
    lookback_period = Period(first=min_event_date).with_history(2)
    is_expired = F.col("expires_at") <= F.timestamp_micros(
        F.lit(max_event_micros - ALLOWED_LATENESS)
    )
    if batch.batch_id:
        customer_filter = partial(matching, rows=admitted.rows, on=["customer_id"])
        stored = union_by_name(
            batch.state(table, lookback_period, customer_filter).withColumn(
                "store", F.lit(table.name)
            )
            for table in STATE_TABLES
        )
        stale, recomputed = _recompute_counters(admitted, stored, lookback_period)
        newly_expired = anti_join(
            batch.state(LIVE, lookback_period, lambda live: live.filter(is_expired)),
            stale,
            LIVE.keys,
        )
        newly_expired = materialize(newly_expired.withColumn("store", F.lit(LIVE.name)))
        counters = recomputed.unionByName(COUNTERS.conform(newly_expired))
        superseded = stale.unionByName(newly_expired)
    else:
        counters = build_expiring_counters(admitted.rows)
        superseded = None

    dated_counters = materialize(
        counters.withColumn("opened_date", F.to_date("opened_at"))
    )
    for table, rows in zip(STATE_TABLES, split(dated_counters, is_expired)):
        rows_to_replace = (
            None
            if superseded is None
            else superseded.filter(F.col("store") == table.name)
        )
        batch.revise(table, rows, lookback_period, rows_to_replace)
    warehouse.publish(
        CLOCK, event_times.agg(F.max("now").alias("now")), version=batch.batch_id
    )


def run_expiring_counters(context: JobContext) -> Report:
    """Maintain a 24-hour counter per customer over the transaction stream, emitting each counter when it expires."""
    checks = (*ingestion_checks(), ALLOWED_LATENESS_CHECK)

    def process_batch(batch: MicroBatch) -> None:
        transactions = deduplicate_by_id(
            filter_valid_rows(batch.rows, checks),
            *velocity.INPUT_COLUMNS,
            transaction_date(),
        )
        admitted = batch.take_in(
            JOURNAL,
            transactions,
            "transaction_timestamp",
            filter_invalid_rows(batch.rows, checks),
        )
        if not admitted.rows.isEmpty():
            _update_counter_state(batch, admitted)

    return run_stream(
        context, JOB, context.source.stream("transaction_events"), process_batch
    )
