"""Monitor the fraud stream's alert rate, error rate and delay over short arrival-time windows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.fraud.detection import ALERT_SCORE, DEFAULT_RULES, FraudRule, apply_rules
from riskloom.fraud.transactions import arrival_delay
from riskloom.functions.dates import SECOND, window_start
from riskloom.operators.quality import filter_valid_rows, not_null, deduplicate_by_id
from riskloom.operators.skew import find_hot_keys
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.sinks.warehouse import Table
from riskloom.streaming.batches import MicroBatch
from riskloom.streaming.runner import StreamJob, run_stream

WINDOW_MINUTES = 2
MERGE_AGGREGATIONS = {
    "transaction_count": F.sum,
    "error_count": F.sum,
    "fraud_count": F.sum,
    "max_delay_seconds": F.max,
}


@dataclass(frozen=True)
class RateLimits:
    fraud_rate: float = 0.05
    error_rate: float = 0.01
    delay_seconds: float = 300


OBSERVATIONS = Table(
    "journals/fraud_rate_observations",
    """transaction_id string, created_timestamp timestamp, window_start timestamp, is_error boolean,
    is_alert boolean, delay_seconds double, window_date date, batch_id bigint""",
    keys=("transaction_id",),
    partition_by=("window_date",),
)
RATES = Table(
    "fraud_rate_windows",
    """window_start timestamp, transaction_count bigint, error_count bigint, fraud_count bigint, fraud_rate double,
    error_rate double, max_delay_seconds double, fraud_breach boolean, error_breach boolean, delay_breach boolean,
    window_date date, batch_id bigint""",
    keys=("window_start",),
    partition_by=("window_date",),
)
JOB = StreamJob(
    "fraud_rate_monitor",
    trigger="2 minutes",
    event_time="created_timestamp",
    watermark="30 seconds",
    output=RATES,
    counters={
        "fraud_breaches": "count_if(fraud_breach)",
        "error_breaches": "count_if(error_breach)",
        "delay_breaches": "count_if(delay_breach)",
    },
)


def build_observations(
    transactions: DataFrame,
    profiles: DataFrame,
    reference_data: DataFrame,
    rules: Sequence[FraudRule],
) -> DataFrame:
    """Return one row per transaction with its window, arrival delay, and error and alert flags."""
    valid_df = filter_valid_rows(
        transactions, not_null("transaction_id", "created_timestamp")
    )
    is_error = F.isnull("customer_id")
    return deduplicate_by_id(
        apply_rules(
            valid_df,
            profiles,
            reference_data,
            find_hot_keys(valid_df, "customer_id"),
            rules,
        ),
        "transaction_id",
        "created_timestamp",
        window_start("created_timestamp", WINDOW_MINUTES).alias("window_start"),
        F.to_date("created_timestamp").alias("window_date"),
        is_error.alias("is_error"),
        (~is_error & (F.col("fraud_score") >= ALERT_SCORE)).alias("is_alert"),
        (arrival_delay() / SECOND).alias("delay_seconds"),
    )


def aggregate_window_totals(observations: DataFrame) -> DataFrame:
    return observations.groupBy("window_start", "window_date").agg(
        F.count("*").alias("transaction_count"),
        F.count_if("is_error").alias("error_count"),
        F.count_if("is_alert").alias("fraud_count"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )


def with_rates(windows: DataFrame, limits: RateLimits) -> DataFrame:
    """Add each window's fraud and error rates, plus breach flags for both rates and the maximum delay."""
    fraud_rate, error_rate = (
        F.col(count_col) / F.col("transaction_count")
        for count_col in ("fraud_count", "error_count")
    )
    return windows.withColumns(
        {
            "fraud_rate": fraud_rate,
            "error_rate": error_rate,
            "fraud_breach": fraud_rate > limits.fraud_rate,
            "error_breach": error_rate > limits.error_rate,
            "delay_breach": F.col("max_delay_seconds") > limits.delay_seconds,
        }
    )


def run_rate_monitor(
    context: JobContext,
    rate_limits: RateLimits = RateLimits(),
    fraud_rules: Sequence[FraudRule] = DEFAULT_RULES,
) -> Report:
    """Track the alert rate, error rate and delay per two-minute window and flag threshold breaches."""
    source = context.source

    def process_batch(batch: MicroBatch) -> None:
        profiles = source.read("customer_profiles")
        reference_data = source.read("reference_data")
        ingested = batch.admit(
            OBSERVATIONS,
            build_observations(batch.rows, profiles, reference_data, fraud_rules),
            "created_timestamp",
        )
        totals = batch.with_earlier_totals(
            RATES,
            aggregate_window_totals(ingested.rows),
            ingested.days,
            MERGE_AGGREGATIONS,
        )
        batch.revise(RATES, with_rates(totals, rate_limits), ingested.days)

    return run_stream(context, JOB, source.stream("transaction_events"), process_batch)
