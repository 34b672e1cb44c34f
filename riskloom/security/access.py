"""Daily resource usage per user and category, with unusual access and privilege escalation detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import preceding_days_window, is_weekend
from riskloom.operators.quality import (
    filter_valid_rows,
    not_null,
    deduplicate_by_id,
    plausible_date,
    filter_invalid_rows,
)
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.security.alerts import ALERTS, build_alerts
from riskloom.sinks.warehouse import Table
from riskloom.sources.lookups import categorize, codes

JOB_ID = "access_patterns_daily"
COUNTERS = {"unusual_access": "count_if(unusual_access_flag)"}

OPENING_HOUR, CLOSING_HOUR = 7, 19
USAGE_LOOKBACK_DAYS = 30

_USAGE_SCHEMA = """process_date date, user_id string, resource_category string, access_frequency bigint,
    avg_session_duration double, off_hours_access_count bigint"""
USAGE = Table(
    "history/resource_usage",
    f"{_USAGE_SCHEMA}, granted_level int",
    keys=("process_date", "user_id", "resource_category"),
    partition_by=("process_date",),
)
PATTERNS = Table(
    "daily_access_patterns",
    f"{_USAGE_SCHEMA}, unusual_access_flag boolean, privilege_escalation_flag boolean",
    keys=USAGE.keys,
    partition_by=USAGE.partition_by,
)


def validate_access_events(
    activities: DataFrame, as_of: date = date.max
) -> tuple[DataFrame, DataFrame]:
    """Split access events into valid rows and invalid rows with `dq_errors`. Events after `as_of` are invalid."""
    access_events = activities.filter(F.col("activity_type") == "ACCESS")
    checks = (
        *not_null("user_id", "resource_id", "event_timestamp"),
        plausible_date("event_timestamp", as_of),
    )
    return filter_valid_rows(access_events, checks), filter_invalid_rows(
        access_events, checks
    )


def aggregate_daily_usage(
    valid_events: DataFrame, lookups: DataFrame, period: Period = ALL_DAYS
) -> DataFrame:
    """Aggregate the period's valid access events by day, user and resource category."""
    time_col = "event_timestamp"
    events = valid_events.filter(period.holds_time(time_col))
    is_off_hours = (
        is_weekend(time_col)
        | (F.hour(time_col) < OPENING_HOUR)
        | (F.hour(time_col) >= CLOSING_HOUR)
    )
    deduplicated = deduplicate_by_id(
        categorize(
            events,
            "resource_id",
            codes(lookups, "RESOURCE"),
            "resource_category",
            "OTHER",
        ),
        "activity_id",
        F.to_date(time_col).alias("process_date"),
        "user_id",
        "resource_category",
        "session_duration",
        is_off_hours.alias("off_hours"),
        F.when(F.col("access_granted"), F.col("privilege_level")).alias(
            "granted_level"
        ),
    )
    return deduplicated.groupBy(*USAGE.keys).agg(
        F.count("*").alias("access_frequency"),
        F.avg("session_duration").alias("avg_session_duration"),
        F.count_if("off_hours").alias("off_hours_access_count"),
        F.max("granted_level").alias("granted_level"),
    )


def flag_usage_anomalies(usage: DataFrame) -> DataFrame:
    """Flag unusual access and privilege escalation by comparing daily usage with the user's history."""
    was_active = (
        F.count("*").over(
            preceding_days_window(["user_id"], "process_date", USAGE_LOOKBACK_DAYS)
        )
        > 0
    )
    is_recent_category = (
        F.count("*").over(
            preceding_days_window(
                ["user_id", "resource_category"], "process_date", USAGE_LOOKBACK_DAYS
            )
        )
        > 0
    )
    is_escalation = F.col("granted_level") > F.max("granted_level").over(
        preceding_days_window(["user_id"], "process_date")
    )
    flags = {
        "unusual_access_flag": was_active & ~is_recent_category,
        "privilege_escalation_flag": is_escalation.eqNullSafe(True),
    }
    return PATTERNS.conform(usage.withColumns(flags))


def build_escalation_alerts(patterns: DataFrame) -> DataFrame:
    alert_columns = {
        "customer_id": F.col("user_id"),
        "subject": F.col("resource_category"),
    }
    return build_alerts(
        patterns.filter("privilege_escalation_flag"),
        "PRIVILEGE_ESCALATION",
        JOB_ID,
        **alert_columns,
    )


def run_access_patterns(
    context: JobContext, period: Period = ALL_DAYS, as_of: date = date.max
) -> Report:
    """Summarise the period's resource access and raise an alert for each privilege escalation."""
    source = context.source
    warehouse = context.warehouse
    with context.ledger.run(JOB_ID, period) as report:
        valid_events, invalid_events = validate_access_events(
            source.read("user_activities"), as_of
        )
        usage = context.history(
            USAGE,
            period,
            lambda history_period: aggregate_daily_usage(
                valid_events, source.read("reference_data"), history_period
            ),
        )
        patterns, _ = context.together(
            lambda: warehouse.replace_days(
                PATTERNS, flag_usage_anomalies(usage), period
            ),
            lambda: context.quarantine(
                JOB_ID, invalid_events, period, "event_timestamp"
            ),
        )
        context.together(
            lambda: warehouse.append_new(ALERTS, build_escalation_alerts(patterns)),
            lambda: report.update(compute_counters(patterns, COUNTERS)),
        )
    return report
