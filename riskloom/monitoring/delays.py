"""Processing delay: the time transactions took to reach the queue, compared with each real-time job's limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import seconds_between
from riskloom.operators.quality import deduplicate_by_id

DELAY_LIMIT_SECONDS = {
    "fraud_detection_stream": 300,
    "velocity_check_stream": 180,
    "pattern_analysis_stream": 240,
    "risk_scoring_stream": 300,
}


def hourly_delays(transactions: DataFrame) -> DataFrame:
    """Count transactions over the delay limit and find the maximum delay, per arrival hour and job."""
    hour = F.date_trunc("hour", "created_timestamp").alias("hour_start")
    delay = seconds_between("transaction_timestamp", "created_timestamp").alias("delay")
    job_metrics = (
        F.struct(
            F.lit(job_id).alias("job_id"),
            F.lit(limit).alias("limit_seconds"),
            F.count_if(F.col("delay") > limit).alias("over_limit"),
        )
        for job_id, limit in DELAY_LIMIT_SECONDS.items()
    )
    return (
        deduplicate_by_id(transactions, "transaction_id", hour, delay)
        .groupBy("hour_start")
        .agg(
            F.array(*job_metrics).alias("jobs"),
            F.count("*").alias("transaction_count"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .select(
            "hour_start", F.inline("jobs"), "transaction_count", "max_delay_seconds"
        )
    )
