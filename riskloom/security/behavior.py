"""Behaviour profiles: daily user activity scored against a baseline of typical hours and locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import zero_if_null
from riskloom.functions.dates import week_start
from riskloom.functions.grading import (
    all_matching_labels,
    label_by_threshold,
    map_lookup,
)
from riskloom.operators.merge import insert_missing, union_by_name, update_from
from riskloom.operators.quality import (
    filter_valid_rows,
    not_null,
    deduplicate_by_id,
    filter_invalid_rows,
)
from riskloom.operators.ranking import first_row_per_group, top_n_per_group
from riskloom.operators.skew import (
    HotKeys,
    transform_with_skew_split,
    find_hot_keys,
    salted_join,
)
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.security.alerts import ALERTS, build_alerts
from riskloom.sinks.warehouse import Table, Warehouse

JOB_ID = "behavior_profiles_daily"
CHECKS = not_null("user_id", "activity_type", "event_timestamp")

BASELINE_WEEKS = 4
NUM_TYPICAL_VALUES = 3
RISK_THRESHOLDS = {"MEDIUM": 50, "HIGH": 80}
CHANGE_DEVIATION_THRESHOLD = 60
ALERT_DEVIATION_THRESHOLD = 85
REFRESH_CONFIDENCE_THRESHOLD = 90
ACTIONS_BY_RISK = {"LOW": "NONE", "MEDIUM": "MONITOR", "HIGH": "STEP_UP_AUTHENTICATION"}
COUNTERS = {
    "high_deviation": f"count_if(deviation_score >= {RISK_THRESHOLDS['HIGH']})",
    "behavior_changes": "count_if(behavior_change_flag)",
    "high_risk_profiles": "count_if(risk_category = 'HIGH')",
    "profile_accuracy": "cast(avg(profile_confidence) AS decimal(5,2))",
}

_TYPICAL_BEHAVIOR_SCHEMA = "typical_hours array<int>, typical_locations array<string>"
BASELINES = Table(
    "behavioral_baseline",
    f"user_id string, baseline_date date, activity_count bigint, active_days int, {_TYPICAL_BEHAVIOR_SCHEMA}",
    keys=("user_id", "baseline_date"),
    partition_by=("baseline_date",),
)
PROFILES = Table(
    "daily_behavior_profiles",
    """process_date date, user_id string, baseline_date date, deviation_score int, anomaly_indicators array<string>,
    profile_confidence int, risk_category string, behavior_change_flag boolean, recommended_action string""",
    keys=("process_date", "user_id"),
    partition_by=("process_date",),
)
REFRESHES = Table(
    "behavioral_baseline_refreshes",
    f"user_id string, baseline_date date, {_TYPICAL_BEHAVIOR_SCHEMA}",
    keys=("user_id", "baseline_date"),
    partition_by=("baseline_date",),
)
CURRENT_BASELINES = Table(
    "current_behavioral_baseline",
    f"user_id string, baseline_date date, {_TYPICAL_BEHAVIOR_SCHEMA}, refresh_count bigint",
    keys=("user_id",),
)


def aggregate_hourly_activity(activities: DataFrame) -> DataFrame:
    """Count valid activities per user, day, hour and location. All baselines and profiles derive from these counts."""
    time_col = "event_timestamp"
    group_columns = (
        "user_id",
        F.to_date(time_col).alias("process_date"),
        F.hour(time_col).alias("hour"),
        "location",
    )
    deduplicated = deduplicate_by_id(
        filter_valid_rows(activities, CHECKS), "activity_id", *group_columns
    )
    return materialize(
        deduplicated.groupBy("user_id", "process_date", "hour", "location").count()
    )


def _count_hours_and_locations(
    hourly_activity: DataFrame, keys: list[str]
) -> DataFrame:
    """Sum the activity counts for each key by `hour` and, separately, by `location`."""
    by_hour = F.struct("hour", F.lit(None).alias("location"))
    by_location = F.struct(F.lit(None).alias("hour"), "location")
    return (
        hourly_activity.select(*keys, "count", F.inline(F.array(by_hour, by_location)))
        .dropna(how="all", subset=["hour", "location"])
        .groupBy(*keys, "hour", "location")
        .agg(F.sum("count").alias("count"))
    )


def _compute_typical_behavior(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent hours and locations for each key."""
    tagged_counts = counts.withColumn("is_hour", F.isnotnull("hour"))
    top_values = top_n_per_group(
        tagged_counts,
        [*keys, "is_hour"],
        [F.desc("count"), "hour", "location"],
        NUM_TYPICAL_VALUES,
    )
    return top_values.groupBy(*keys).agg(
        F.sort_array(F.collect_list("hour")).alias("typical_hours"),
        F.sort_array(F.collect_list("location")).alias("typical_locations"),
    )


def build_weekly_baselines(hourly_activity: DataFrame) -> DataFrame:
    """Build a trailing four-week baseline dated the Monday after each week in which a user was active."""
    keys = list(BASELINES.keys)
    lookback_days = 7 * (BASELINE_WEEKS - 1)
    baseline_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("baseline_date"))
        .rangeBetween(-lookback_days, 0)
    )
    baseline_dates = F.array(
        *(
            F.date_add("baseline_date", offset)
            for offset in range(0, lookback_days + 1, 7)
        )
    )

    def build_baselines(df: DataFrame, _hot_keys: HotKeys) -> DataFrame:
        with_baseline_date = df.withColumn(
            "baseline_date", week_start("process_date") + 7
        )
        activity_totals = (
            with_baseline_date.groupBy(*keys)
            .agg(
                F.sum("count").alias("activities"),
                F.count_distinct("process_date").alias("days"),
            )
            .withColumn("activity_count", F.sum("activities").over(baseline_window))
            .withColumn("active_days", F.sum("days").over(baseline_window))
        )
        counts = (
            _count_hours_and_locations(with_baseline_date, keys)
            .withColumn("baseline_date", F.explode(baseline_dates))
            .groupBy(*keys, "hour", "location")
            .agg(F.sum("count").alias("count"))
        )
        return BASELINES.conform(
            activity_totals.join(_compute_typical_behavior(counts, keys), keys)
        )

    return transform_with_skew_split(
        hourly_activity, find_hot_keys(hourly_activity, "user_id"), build_baselines
    )


def build_daily_profiles(hourly_activity: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each user's daily deviation from the latest baseline dated on or before that day."""
    with_week = hourly_activity.withColumn("week", week_start("process_date"))
    # Baselines take effect on Mondays, so one lookup per user and week is enough.
    baseline = F.struct(
        "baseline_date", "active_days", "typical_hours", "typical_locations"
    ).alias("baseline")
    baseline_versions = baselines.select(
        "user_id", F.col("baseline_date").alias("week"), baseline
    )
    effective_baselines = (
        union_by_name(
            [with_week.select("user_id", "week").distinct(), baseline_versions]
        )
        .withColumn(
            "in_force",
            F.max("baseline").over(Window.partitionBy("user_id").orderBy("week")),
        )
        .filter(F.isnull("baseline"))
        .select("user_id", "week", "in_force.*")
    )

    def count_atypical(typical_col: str, value_col: str) -> Column:
        return zero_if_null(
            F.sum(
                F.when(~F.array_contains(typical_col, F.col(value_col)), F.col("count"))
            )
        )

    join_keys = ["user_id", "week"]
    daily_counts = (
        salted_join(
            with_week,
            effective_baselines,
            join_keys,
            find_hot_keys(with_week, *join_keys),
            "location",
        )
        .groupBy("process_date", *join_keys, "baseline_date", "active_days")
        .agg(
            F.sum("count").alias("activities"),
            count_atypical("typical_hours", "hour").alias("odd_hours"),
            count_atypical("typical_locations", "location").alias("odd_places"),
        )
    )
    activity_count = F.col("activities")
    atypical_hour_count = F.col("odd_hours")
    atypical_location_count = F.col("odd_places")
    deviation = F.floor(
        50 * (atypical_hour_count + atypical_location_count) / activity_count
    )
    indicators = {
        "UNUSUAL_HOURS": 2 * atypical_hour_count > activity_count,
        "UNUSUAL_LOCATION": 2 * atypical_location_count > activity_count,
    }
    profiles = daily_counts.withColumns(
        {
            "deviation_score": deviation,
            "anomaly_indicators": all_matching_labels(indicators),
            "profile_confidence": F.least(10 * zero_if_null("active_days"), F.lit(100)),
            "risk_category": label_by_threshold(deviation, RISK_THRESHOLDS, "LOW"),
            "behavior_change_flag": deviation >= CHANGE_DEVIATION_THRESHOLD,
        }
    )
    return PROFILES.conform(
        profiles.withColumn(
            "recommended_action", map_lookup("risk_category", ACTIONS_BY_RISK)
        )
    )


def build_anomaly_alerts(profiles: DataFrame) -> DataFrame:
    """Build an alert for each daily profile that reaches the deviation alert threshold or is high risk."""
    anomalous_profiles = profiles.filter(
        (F.col("deviation_score") >= ALERT_DEVIATION_THRESHOLD)
        | (F.col("risk_category") == "HIGH")
    )
    return build_alerts(
        anomalous_profiles,
        "BEHAVIORAL_ANOMALY",
        JOB_ID,
        customer_id=F.col("user_id"),
        risk_score=F.col("deviation_score"),
        recommended_action=F.col("recommended_action"),
    )


def build_baseline_refreshes(
    profiles: DataFrame, hourly_activity: DataFrame
) -> DataFrame:
    """Build a single-day baseline for each high-confidence behaviour change, dated the following day."""
    keys = ["user_id", "process_date"]
    is_high_confidence_change = F.col("behavior_change_flag") & (
        F.col("profile_confidence") >= REFRESH_CONFIDENCE_THRESHOLD
    )
    changes = profiles.filter(is_high_confidence_change).select(*keys)
    typical_behavior = _compute_typical_behavior(
        _count_hours_and_locations(
            hourly_activity.join(changes, keys, "left_semi"), keys
        ),
        keys,
    )
    return changes.join(typical_behavior, keys).withColumn(
        "baseline_date", F.date_add("process_date", 1)
    )


def refresh_current_baselines(
    warehouse: Warehouse, baselines: DataFrame, refreshes: DataFrame
) -> None:
    """Insert the earliest baseline for each new user, then apply each user's latest refresh.

    Refreshes are upserted by user and date, so applying them is idempotent and order-independent.
    """
    warehouse.upsert(REFRESHES, refreshes)
    initial_baselines = first_row_per_group(
        baselines, ["user_id"], ["baseline_date"]
    ).withColumn("refresh_count", F.lit(0))
    current_baselines = insert_missing(
        warehouse.read(CURRENT_BASELINES),
        CURRENT_BASELINES.conform(initial_baselines),
        ["user_id"],
    )
    latest = F.max(
        F.struct("baseline_date", "typical_hours", "typical_locations")
    ).alias("latest")
    latest_refreshes = (
        warehouse.read(REFRESHES)
        .groupBy("user_id")
        .agg(latest, F.count("*").alias("refresh_count"))
    )
    updates = latest_refreshes.select("user_id", "latest.*", "refresh_count")
    warehouse.publish(
        CURRENT_BASELINES, update_from(current_baselines, updates, ["user_id"])
    )


def _extend_for_baseline_lookback(period: Period) -> Period:
    """Extend the period backwards by the baseline lookback if it contains a Monday (a baseline date)."""
    days_to_monday = -period.first.weekday() % 7
    return (
        period.with_history(7 * BASELINE_WEEKS)
        if days_to_monday <= (period.last - period.first).days
        else period
    )


def run_baseline_build(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Write the weekly behaviour baselines dated in the period."""
    with context.ledger.run("behavior_baseline_build", period) as report:
        time_filter = _extend_for_baseline_lookback(period).holds_time(
            "event_timestamp"
        )
        baselines = build_weekly_baselines(
            aggregate_hourly_activity(
                context.source.read("user_activities").filter(time_filter)
            )
        )
        report.update(
            compute_counters(
                context.warehouse.replace_days(BASELINES, baselines, period)
            )
        )
    return report


def run_behavior_profiles(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Write the period's daily profiles, alert on anomalies, and refresh baselines where behaviour changed."""
    warehouse = context.warehouse
    with context.ledger.run(JOB_ID, period) as report:
        activities = context.source.read("user_activities")
        time_filter = _extend_for_baseline_lookback(
            context.ledger.outstanding(BASELINES.name, period)
        ).holds_time("event_timestamp")
        hourly_with_history, _ = context.together(
            lambda: aggregate_hourly_activity(activities.filter(time_filter)),
            lambda: context.quarantine(
                JOB_ID,
                filter_invalid_rows(activities, CHECKS),
                period,
                "event_timestamp",
            ),
        )
        baselines = context.history(
            BASELINES,
            period,
            lambda _history_period: build_weekly_baselines(hourly_with_history),
        )
        hourly_activity = hourly_with_history.filter(period.holds_day("process_date"))
        profiles = warehouse.replace_days(
            PROFILES, build_daily_profiles(hourly_activity, baselines), period
        )
        context.together(
            lambda: refresh_current_baselines(
                warehouse,
                baselines,
                build_baseline_refreshes(profiles, hourly_activity),
            ),
            lambda: warehouse.append_new(ALERTS, build_anomaly_alerts(profiles)),
            lambda: report.update(compute_counters(profiles, COUNTERS)),
        )
    return report
