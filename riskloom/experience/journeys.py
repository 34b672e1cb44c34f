"""Journey mapping: outcome, friction and success probability per journey, plus alerts, segments and profiles."""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.experience.journey_paths import (
    CHECKS,
    LEGS,
    PATH_WINDOW_DAYS,
    build_journey_legs,
    count_transitions,
    stage_visits,
    get_top_paths,
    merge_journey_legs,
)
from riskloom.experience.sessions import detect_sequence_faults
from riskloom.functions.arithmetic import (
    zero_if_null,
    percentage,
    rounded_mean,
    rounded_ratio,
)
from riskloom.functions.dates import preceding_days_window
from riskloom.functions.grading import first_matching_label, label_by_threshold
from riskloom.functions.text import LIST_SEPARATOR, joined, explode_delimited
from riskloom.operators.merge import union_by_name
from riskloom.operators.quality import filter_invalid_rows
from riskloom.operators.ranking import most_frequent_per_group
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table, collect_distinct_dates

JOB_ID = "journey_mapping_daily"
COUNTERS = {"friction_point_count": "sum(friction_count)"}

# Minimum friction count for each friction band, and for an EXCESSIVE_FRICTION alert.
FRICTION_THRESHOLDS = {"LOW": 1, "HIGH": 3}
EXCESSIVE_FRICTION = 4
UNPROMISING, PROMISING = 0.6, 0.8
ENGAGEMENT_THRESHOLDS = {"MEDIUM": 3, "HIGH": 5}
TOP_FRICTION_POINTS = 5

ANALYSIS = Table(
    "daily_journey_analysis",
    """customer_id string, session_id string, process_date date, journey_duration bigint, journey_type string,
    journey_stage string, completion_status string, friction_points string, friction_count bigint,
    success_probability double, next_best_action string""",
    keys=("customer_id", "session_id"),
    partition_by=("process_date",),
)
SEQUENCE_FAULTS = Table(
    "journey_sequence_faults",
    """session_id string, event_count bigint, null_numbers bigint, repeated_numbers bigint, missing_numbers bigint,
    time_reversals bigint""",
    keys=("session_id",),
)
SEGMENTS = Table(
    "journey_segments",
    """customer_id string, journey_type string, completion_status string, friction_band string, journey_count bigint,
    last_date date, segment_customers bigint""",
    keys=("customer_id", "journey_type", "completion_status", "friction_band"),
)
ALERTS = Table(
    "journey_optimization_alerts",
    """customer_id string, session_id string, journey_type string, alert_type string, severity string,
    alert_date date, friction_details string, recommended_action string""",
    keys=("customer_id", "session_id", "alert_date"),
    partition_by=("alert_date",),
)
PROFILES = Table(
    "customer_journey_profiles",
    """customer_id string, profile_date date, preferred_journey_type string, avg_completion_rate decimal(3,2),
    friction_tolerance decimal(12,2), engagement_level string""",
    keys=("customer_id", "profile_date"),
    partition_by=("profile_date",),
)
PATHS = Table(
    "journey_top_paths",
    "process_date date, journey_type string, path_rank int, path string, journey_count bigint, completion_rate double",
    keys=("process_date", "journey_type", "path_rank"),
    partition_by=("process_date",),
)

# Daily history tables that let incremental runs avoid rescanning the events and journeys of earlier days.
_daily_table = partial(Table, partition_by=("process_date",))
SESSION_DAYS = _daily_table(
    "history/session_days",
    "session_id string, process_date date",
    sort_by=("session_id",),
)
STAGE_TOTALS = _daily_table(
    "history/journey_stages",
    "journey_type string, touchpoint_type string, reached bigint, completed bigint, process_date date",
)
MOVE_TOTALS = _daily_table(
    "history/journey_moves",
    "journey_type string, from_touchpoint string, to_touchpoint string, completed_count bigint, process_date date",
)
CUSTOMER_TOTALS = _daily_table(
    "history/customer_journeys",
    """customer_id string, journey_type string, completion_status string, friction_band string, journeys bigint,
    frictions bigint, process_date date""",
)


def _is_completed() -> Column:
    return F.col("completion_status") == "COMPLETED"


def build_journey_outcomes(legs: DataFrame) -> DataFrame:
    """Return one row per journey with its type, duration, completion status and friction."""
    journeys = merge_journey_legs(legs, "frictions", LIST_SEPARATOR)
    renamed = journeys.withColumnsRenamed(
        {"text": "friction_points", "items": "friction_count"}
    )
    return renamed.withColumn(
        "completion_status",
        F.when(F.col("completed"), "COMPLETED").otherwise("ABANDONED"),
    )


def completed_moves(legs: DataFrame) -> DataFrame:
    return count_transitions(legs.filter("completed"), "process_date")


def customer_totals(legs: DataFrame) -> DataFrame:
    """Count `journeys` and `frictions` by customer, day, journey type, completion status and friction band."""
    return (
        build_journey_outcomes(legs)
        .withColumn(
            "friction_band",
            label_by_threshold(F.col("friction_count"), FRICTION_THRESHOLDS, "NONE"),
        )
        .groupBy(*SEGMENTS.keys, "process_date")
        .agg(F.count("*").alias("journeys"), F.sum("friction_count").alias("frictions"))
    )


def compute_historical_stage_stats(
    stage_totals: DataFrame, transition_totals: DataFrame
) -> DataFrame:
    """Compute the success probability and best next touchpoint per day, journey type and stage from prior days."""
    stage_keys = ["journey_type", "journey_stage"]
    prior_days = preceding_days_window(stage_keys, "process_date")
    probability = (zero_if_null(F.sum("completed").over(prior_days)) + 1) / (
        zero_if_null(F.sum("reached").over(prior_days)) + 2
    )
    visits = stage_totals.withColumnRenamed("touchpoint_type", "journey_stage")

    # Running counts never decrease, so the highest count before a day identifies the top transition at that point.
    running_count = F.sum("completed_count").over(
        Window.partitionBy(*stage_keys, "to_touchpoint").orderBy("process_date")
    )
    transition_scores = (
        transition_totals.withColumnRenamed("from_touchpoint", "journey_stage")
        .filter(F.col("to_touchpoint") != F.col("journey_stage"))
        .select(
            *stage_keys,
            "process_date",
            F.struct(-running_count, "to_touchpoint").alias("standing")
        )
    )
    return (
        union_by_name([visits, transition_scores])
        .withColumns(
            {
                "success_probability": probability,
                "best_move": F.min("standing").over(prior_days)["to_touchpoint"],
            }
        )
        .filter(F.isnull("standing"))
        .select(*stage_keys, "process_date", "success_probability", "best_move")
    )


def build_journey_map(legs: DataFrame, stage_stats: DataFrame) -> DataFrame:
    """Return journey outcomes with their success probability and, for abandoned journeys, the next best action."""
    journeys = build_journey_outcomes(legs).join(
        materialize(stage_stats), ["journey_type", "journey_stage", "process_date"]
    )
    return ANALYSIS.conform(
        journeys.withColumn(
            "next_best_action", F.when(~_is_completed(), F.col("best_move"))
        )
    )


def build_journey_segments(totals: DataFrame) -> DataFrame:
    """Count each customer's journeys by type, completion status and friction band, and add each segment's size."""
    segment_keys = list(SEGMENTS.keys[1:])
    all_time_aggs = F.sum("journeys").alias("journey_count"), F.max(
        "process_date"
    ).alias("last_date")
    members = materialize(totals.groupBy(*SEGMENTS.keys).agg(*all_time_aggs))
    segment_sizes = materialize(
        members.groupBy(*segment_keys).agg(F.count("*").alias("segment_customers"))
    )
    return SEGMENTS.conform(members.join(segment_sizes, segment_keys))


def build_optimization_alerts(journeys: DataFrame) -> DataFrame:
    """Build an alert for each mapped journey that was abandoned or has high friction or a low success probability."""
    peer_keys = ["process_date", "journey_type"]
    friction = F.col("friction_count")
    probability = F.col("success_probability")
    peer_totals = journeys.groupBy(*peer_keys).agg(
        F.sum("journey_duration").alias("peer_seconds"), F.count("*").alias("peers")
    )
    high_severity_rules = {
        "HIGH_PROBABILITY_ABANDONMENT": ~_is_completed() & (probability >= PROMISING),
        "EXCESSIVE_FRICTION": friction >= EXCESSIVE_FRICTION,
    }
    is_prolonged = F.col("journey_duration") * F.col("peers") > 2 * F.col(
        "peer_seconds"
    )
    return (
        journeys.filter(
            ~_is_completed()
            | (friction >= FRICTION_THRESHOLDS["HIGH"])
            | (probability <= UNPROMISING)
        )
        .join(materialize(peer_totals), peer_keys)
        .withColumn(
            "alert_type",
            first_matching_label(
                {**high_severity_rules, "PROLONGED_JOURNEY": is_prolonged},
                "OPTIMIZATION_OPPORTUNITY",
            ),
        )
        .withColumn(
            "severity",
            F.when(F.col("alert_type").isin(*high_severity_rules), "HIGH").otherwise(
                "MEDIUM"
            ),
        )
        .withColumn("alert_date", F.date_add("process_date", 1))
        .withColumnsRenamed(
            {
                "friction_points": "friction_details",
                "next_best_action": "recommended_action",
            }
        )
    )


def customer_profiles(totals: DataFrame) -> DataFrame:
    """Build daily customer profiles: completion rate, friction, engagement and most completed journey type to date."""
    journey_count = F.col("journeys")
    totals_by_type = totals.groupBy(
        "customer_id", F.col("process_date").alias("profile_date"), "journey_type"
    ).agg(
        F.sum(journey_count).alias("journeys"),
        F.sum(F.when(_is_completed(), journey_count).otherwise(0)).alias("completed"),
        F.sum(F.when(F.col("frictions") > 0, journey_count).otherwise(0)).alias(
            "with_friction"
        ),
        F.sum("frictions").alias("frictions"),
    )
    # Running counts never decrease, so the highest count up to a day identifies the top journey type as of that day.
    running_count = F.sum("completed").over(
        Window.partitionBy("customer_id", "journey_type").orderBy("profile_date")
    )
    top_ranked = F.min("standing").over(
        Window.partitionBy("customer_id").orderBy("profile_date")
    )
    return PROFILES.conform(
        totals_by_type.repartition("customer_id")
        .withColumn(
            "standing",
            F.when(running_count > 0, F.struct(-running_count, "journey_type")),
        )
        .withColumn("preferred_journey_type", top_ranked["journey_type"])
        .groupBy(*PROFILES.keys, "preferred_journey_type")
        .agg(
            rounded_ratio(F.sum("completed"), F.sum("journeys"), 2).alias(
                "avg_completion_rate"
            ),
            rounded_ratio(F.sum("frictions"), F.sum("with_friction"), 2).alias(
                "friction_tolerance"
            ),
            label_by_threshold(F.sum("journeys"), ENGAGEMENT_THRESHOLDS, "LOW").alias(
                "engagement_level"
            ),
        )
    )


def build_daily_metrics(journeys: DataFrame, events: DataFrame) -> DataFrame:
    """Compute daily journey volume, completion, duration and top friction points, plus unvalidated event counts."""
    is_completed = _is_completed()
    traffic = events.groupBy(F.to_date("event_timestamp").alias("process_date")).agg(
        F.count_distinct("event_id").alias("touchpoint_events"),
        F.count_distinct("session_id").alias("active_sessions"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    outcomes = journeys.groupBy("process_date").agg(
        F.count("*").alias("journey_count"),
        F.count_if(is_completed).alias("completed_journeys"),
        F.count_if(~is_completed).alias("abandoned_journeys"),
        F.count_if(F.col("friction_count") >= FRICTION_THRESHOLDS["HIGH"]).alias(
            "high_friction_journeys"
        ),
        percentage(F.count_if(is_completed), F.count("*"))
        .cast("decimal(5,2)")
        .alias("completion_rate"),
        rounded_mean(F.when(is_completed, F.col("journey_duration")), 2)
        .cast("decimal(18,2)")
        .alias("avg_duration"),
    )
    friction_points = journeys.select(
        "process_date", explode_delimited("friction_points").alias("point")
    )
    top_points = most_frequent_per_group(
        friction_points,
        ["process_date"],
        "point",
        TOP_FRICTION_POINTS,
        "top_friction_points",
    )
    metrics = traffic.join(outcomes, "process_date").join(
        top_points, "process_date", "left"
    )
    return metrics.withColumn("top_friction_points", joined("top_friction_points"))


def read_active_session_events(context: JobContext, period: Period) -> DataFrame:
    """Read all events, regardless of date, for sessions with at least one event in the period.

    Session length is unbounded, so a stored session-date index determines which earlier days to read.
    """
    events = context.source.read("interaction_events")
    timestamp_col = "event_timestamp"

    def build_session_index(days: Period) -> DataFrame:
        session_dates = events.filter(days.holds_time(timestamp_col)).select(
            "session_id", F.to_date(timestamp_col).alias("process_date")
        )
        return session_dates.dropna().distinct()

    if period == ALL_DAYS:
        return events
    index = context.history(SESSION_DAYS, period, build_session_index)
    active_sessions = materialize(
        index.filter(period.holds_day("process_date")).select("session_id").distinct()
    )
    prior_dates = collect_distinct_dates(
        index.filter(~period.holds_day("process_date")).join(
            active_sessions, "session_id", "semi"
        ),
        "process_date",
    )
    scan_periods = [Period(first=period.first), *map(Period.of_day, prior_dates)]
    candidates = events.filter(
        reduce(or_, (days.holds_time(timestamp_col) for days in scan_periods))
    )
    return salted_join(
        candidates,
        active_sessions,
        ["session_id"],
        find_hot_keys(candidates, "session_id"),
        "event_id",
        "left_semi",
    )


def run_journey_mapping(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Map the journeys that began in the period, and update the journey alerts, segments and profiles."""
    warehouse = context.warehouse
    with context.ledger.run(JOB_ID, period) as report:
        events = context.source.read("interaction_events")
        active_events = read_active_session_events(context, period)
        context.together(
            lambda: context.history(
                LEGS,
                period,
                lambda days: build_journey_legs(
                    active_events if days == period else events
                ),
            ),
            lambda: warehouse.publish(
                SEQUENCE_FAULTS,
                detect_sequence_faults(active_events).filter(~F.col("is_valid")),
            ),
            lambda: context.quarantine(
                JOB_ID, filter_invalid_rows(events, CHECKS), period, "event_timestamp"
            ),
        )

        def update_history(
            table: Table, aggregate: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            return context.history(
                table, period, lambda days: aggregate(warehouse.read(LEGS, days))
            )

        def write_journey_tables() -> None:
            history_tasks = partial(
                update_history, STAGE_TOTALS, stage_visits
            ), partial(update_history, MOVE_TOTALS, completed_moves)
            journeys = build_journey_map(
                warehouse.read(LEGS, period),
                compute_historical_stage_stats(*context.together(*history_tasks)),
            )
            stored = warehouse.replace_days(ANALYSIS, journeys, period)
            warehouse.append_new(ALERTS, build_optimization_alerts(stored))
            report.update(
                compute_counters(stored, COUNTERS),
                faulty_sequences=warehouse.read(SEQUENCE_FAULTS).count(),
            )

        def write_customer_tables() -> None:
            totals = update_history(CUSTOMER_TOTALS, customer_totals)
            active_customer_totals = totals.join(
                warehouse.read(CUSTOMER_TOTALS, period), "customer_id", "left_semi"
            )
            profiles = customer_profiles(active_customer_totals).filter(
                period.holds_day("profile_date")
            )
            context.together(
                lambda: warehouse.publish(SEGMENTS, build_journey_segments(totals)),
                lambda: warehouse.upsert(PROFILES, profiles),
            )

        context.together(write_journey_tables, write_customer_tables)
    return report


def run_top_paths(
    context: JobContext,
    period: Period = ALL_DAYS,
    path_window_days: int = PATH_WINDOW_DAYS,
) -> Report:
    """Rank the paths of mapped journeys over a trailing window for each day in the period."""
    warehouse = context.warehouse
    with context.ledger.run("journey_top_paths", period) as report:
        top_paths = get_top_paths(
            warehouse.read(LEGS, period.with_history(path_window_days - 1)),
            path_window_days,
        )
        report.update(
            compute_counters(warehouse.replace_days(PATHS, top_paths, period))
        )
    return report
