"""Monitor the input error rates of the velocity check and risk scoring jobs per trigger interval."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fraud import scoring, velocity
from riskloom.fraud.insights import INSIGHT_CHECKS
from riskloom.fraud.transactions import ALLOWED_LATENESS_CHECK, ingestion_checks
from riskloom.functions.dates import window_start
from riskloom.functions.grading import map_lookup
from riskloom.operators.quality import (
    filter_valid_rows,
    not_null,
    passes_all_checks,
    filter_invalid_rows,
)
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.sinks.warehouse import Table
from riskloom.streaming.batches import MicroBatch
from riskloom.streaming.runner import StreamJob, run_stream

CHECKS = not_null("record_id", "observed_at")
MERGE_AGGREGATIONS = {"record_count": F.sum, "error_count": F.sum}


@dataclass(frozen=True)
class ErrorLimits:
    """Maximum allowed error rate per window for each job."""

    velocity: float = 0.01
    scoring: float = 0.01


OBSERVATIONS = Table(
    "journals/error_rate_observations",
    """job_id string, record_id string, observed_at timestamp, window_start timestamp, is_error boolean,
    window_date date, batch_id bigint""",
    keys=("job_id", "record_id"),
    partition_by=("window_date",),
)
RATES = Table(
    "error_rate_windows",
    """job_id string, window_start timestamp, record_count bigint, error_count bigint, error_rate double,
    error_breach boolean, window_date date, batch_id bigint""",
    keys=("job_id", "window_start"),
    partition_by=("window_date",),
)
JOB = StreamJob(
    "realtime_error_rate_monitor",
    trigger="3 minutes",
    event_time="observed_at",
    watermark="30 seconds",
    output=RATES,
    counters={"error_breaches": "count_if(error_breach)"},
)


def build_observations(transactions: DataFrame, insights: DataFrame) -> DataFrame:
    """Assign each input record to its job's trigger window and flag records that fail that job's validation."""

    def build_job_observations(
        job: StreamJob, df: DataFrame, id_col: str, timestamp_col: str, is_valid: Column
    ) -> DataFrame:
        trigger_minutes = int(job.trigger.removesuffix(" minutes"))
        return df.select(
            F.lit(job.job_id).alias("job_id"),
            F.col(id_col).alias("record_id"),
            F.col(timestamp_col).alias("observed_at"),
            window_start(timestamp_col, trigger_minutes).alias("window_start"),
            (~is_valid).alias("is_error"),
            F.to_date(timestamp_col).alias("window_date"),
        )

    is_valid_transaction = passes_all_checks(
        (*ingestion_checks(), ALLOWED_LATENESS_CHECK)
    )
    velocity_df = build_job_observations(
        velocity.JOB,
        transactions,
        "transaction_id",
        "created_timestamp",
        is_valid_transaction,
    )
    return velocity_df.union(
        build_job_observations(
            scoring.JOB,
            insights,
            "insight_id",
            "insight_timestamp",
            passes_all_checks(INSIGHT_CHECKS),
        )
    )


def with_error_breach(windows: DataFrame, limits: ErrorLimits) -> DataFrame:
    error_rate = F.col("error_count") / F.col("record_count")
    threshold = map_lookup(
        "job_id",
        {velocity.JOB.job_id: limits.velocity, scoring.JOB.job_id: limits.scoring},
    )
    return windows.withColumns(
        {"error_rate": error_rate, "error_breach": error_rate > threshold}
    )


def run_error_monitor(
    context: JobContext, error_limits: ErrorLimits = ErrorLimits()
) -> Report:
    """Track velocity check and risk scoring error rates per trigger interval and flag threshold breaches."""

    def process_batch(batch: MicroBatch) -> None:
        valid_df = filter_valid_rows(batch.rows, CHECKS).distinct()
        ingested = batch.take_in(
            OBSERVATIONS,
            valid_df,
            "observed_at",
            filter_invalid_rows(batch.rows, CHECKS),
        )
        batch_counts = ingested.rows.groupBy(*RATES.keys, "window_date").agg(
            F.count("*").alias("record_count"),
            F.count_if("is_error").alias("error_count"),
        )
        totals = batch.with_earlier_totals(
            RATES, batch_counts, ingested.days, MERGE_AGGREGATIONS
        )
        batch.revise(RATES, with_error_breach(totals, error_limits), ingested.days)

    stream = build_observations(
        context.source.stream("transaction_events"),
        context.source.stream("pattern_insights"),
    )
    return run_stream(context, JOB, stream, process_batch)
