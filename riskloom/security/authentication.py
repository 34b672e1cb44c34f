"""Authentication analytics: daily login metrics, risk indicators and volume anomalies per user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import share_of
from riskloom.operators.ordered import with_running_aggregates, sum_aggregate
from riskloom.operators.quality import (
    filter_valid_rows,
    in_range,
    not_null,
    deduplicate_by_id,
    passes_all_checks,
    filter_invalid_rows,
)
from riskloom.operators.skew import HotKeys, transform_with_skew_split, find_hot_keys
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.sinks.warehouse import Table

JOB_ID = "auth_analytics_daily"
CHECKS = (*not_null("user_id", "event_timestamp"), in_range("risk_score", 0, 100))
KEYS = ["process_date", "user_id"]
MAX_USUAL_NETWORKS = 2
HISTORY_DAYS = 7
ANOMALY_Z_THRESHOLD = 3

ANALYTICS = Table(
    "daily_auth_analytics",
    """process_date date, user_id string, total_attempts bigint, successful_auths bigint, failed_auths bigint,
    avg_risk_score double, unique_devices bigint, geo_variance_flag boolean""",
    keys=tuple(KEYS),
    partition_by=("process_date",),
)


def filter_login_attempts(activities: DataFrame) -> DataFrame:
    return activities.filter(F.col("activity_type") == "LOGIN")


def _get_valid_logins(activities: DataFrame) -> DataFrame:
    return filter_valid_rows(filter_login_attempts(activities), CHECKS).withColumn(
        "process_date", F.to_date("event_timestamp")
    )


def aggregate_daily_logins(activities: DataFrame) -> DataFrame:
    """Aggregate login metrics per user and day, flagging days with attempts from more than two networks."""
    network = F.substring_index("ip_address", ".", 2).alias("network")
    auth_result = F.col("auth_result")
    value_columns = auth_result, "risk_score", "device_fingerprint", network
    return (
        deduplicate_by_id(
            _get_valid_logins(activities), "activity_id", *KEYS, *value_columns
        )
        .groupBy(*KEYS)
        .agg(
            F.count("*").alias("total_attempts"),
            F.count_if(auth_result == "SUCCESS").alias("successful_auths"),
            F.count_if(auth_result == "FAILURE").alias("failed_auths"),
            F.avg("risk_score").alias("avg_risk_score"),
            F.count_distinct("device_fingerprint").alias("unique_devices"),
            (F.count_distinct("network") > MAX_USUAL_NETWORKS).alias(
                "geo_variance_flag"
            ),
        )
    )


def _compute_failure_streaks(deliveries: DataFrame, hot: HotKeys) -> DataFrame:
    """Compute the failure rate and longest failure streak, using the running count of non-failures as a streak ID."""
    is_failure = F.col("auth_result").eqNullSafe("FAILURE")
    streak_id_agg = {"run": sum_aggregate((~is_failure).cast("int"))}
    return (
        with_running_aggregates(
            deliveries.distinct(),
            hot,
            ["event_timestamp", "activity_id"],
            streak_id_agg,
        )
        .groupBy(*KEYS, "run")
        .agg(F.count("*").alias("attempts"), F.count_if(is_failure).alias("failures"))
        .groupBy(*KEYS)
        .agg(
            (F.sum("failures") / F.sum("attempts")).alias("failure_rate"),
            F.max("failures").alias("longest_failure_run"),
        )
    )


def compute_risk_indicators(activities: DataFrame) -> DataFrame:
    """Compute the failure rate, longest failure streak and number of new devices per user and day."""
    logins = _get_valid_logins(activities)
    attempts = logins.select("activity_id", *KEYS, "event_timestamp", "auth_result")
    failure_stats = transform_with_skew_split(
        attempts, find_hot_keys(attempts, *KEYS), _compute_failure_streaks
    )
    new_devices = (
        logins.dropna(subset="device_fingerprint")
        .groupBy("user_id", "device_fingerprint")
        .agg(F.min("process_date").alias("process_date"))
        .groupBy(*KEYS)
        .agg(F.count("*").alias("new_devices"))
    )
    return failure_stats.join(new_devices, KEYS, "left").fillna({"new_devices": 0})


def detect_volume_anomalies(daily_logins: DataFrame) -> DataFrame:
    """Flag anomalous daily login volumes by z-score against the user's previous seven active days."""
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("process_date")
        .rowsBetween(-HISTORY_DAYS, -1)
    )
    attempts = F.col("total_attempts")
    mean = F.avg(attempts).over(history_window)
    return daily_logins.select(
        *KEYS,
        attempts,
        F.count(attempts).over(history_window).cast("int").alias("history_days"),
        mean.alias("history_mean"),
        F.try_divide(
            attempts - mean, F.stddev_samp(attempts).over(history_window)
        ).alias("z_score"),
    ).withColumn(
        "is_anomaly",
        F.coalesce(F.round(F.abs("z_score"), 6) >= ANOMALY_Z_THRESHOLD, F.lit(False)),
    )


def run_auth_analytics(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Validate the period's login attempts and summarise them per user and day."""
    with context.ledger.run(JOB_ID, period) as report:
        logins = filter_login_attempts(context.source.read("user_activities"))
        period_logins = logins.filter(period.holds_time("event_timestamp"))
        analytics, pass_rate, _ = context.together(
            lambda: context.warehouse.replace_days(
                ANALYTICS, aggregate_daily_logins(period_logins), period
            ),
            lambda: period_logins.agg(share_of(passes_all_checks(CHECKS))).first()[0],
            lambda: context.quarantine(
                JOB_ID, filter_invalid_rows(logins, CHECKS), period, "event_timestamp"
            ),
        )
        report.update(compute_counters(analytics), validation_pass_rate=pass_rate)
    return report
