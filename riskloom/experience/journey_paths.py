"""Journey path analysis: touchpoint sequences, transitions, funnels and completion probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import seconds_between
from riskloom.operators.markov import solve_absorbing_chains
from riskloom.operators.quality import filter_valid_rows, in_range, not_null, split
from riskloom.operators.ranking import top_n_per_group
from riskloom.operators.skew import (
    BLOCK_COLUMN,
    HotKeys,
    transform_with_skew_split,
    find_hot_keys,
    assign_range_blocks,
)
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table

CHECKS = (
    *not_null(
        "customer_id",
        "session_id",
        "touchpoint_id",
        "touchpoint_type",
        "event_timestamp",
    ),
    in_range("effort_score", 1, 7),
)
FRICTION_EFFORT_THRESHOLD = 5
PATH_SEPARATOR = " > "
PATH_WINDOW_DAYS = 30
TOP_PATHS = 10

JOURNEY_KEYS = ("customer_id", "session_id")
JOURNEY_ATTRIBUTES = (
    "process_date",
    "journey_duration",
    "journey_type",
    "journey_stage",
    "completed",
)

# Larger than any 32-bit int, so steps with a null sequence number sort last.
_NULL_SEQUENCE_POSITION = 2**31
STEP_ORDER = ("position", "event_timestamp", "event_id")
_STEP_COLUMNS = (*STEP_ORDER, "touchpoint_type", "is_goal", "is_friction")

LEGS = Table(
    "history/journey_legs",
    """customer_id string, session_id string, leg int, touchpoints array<string>, frictions array<string>,
    next_touchpoint string, is_whole boolean, process_date date, journey_duration bigint, journey_type string,
    journey_stage string, completed boolean""",
    keys=(*JOURNEY_KEYS, "leg"),
    partition_by=("process_date",),
)


def journey_steps(events: DataFrame) -> DataFrame:
    """Return the valid events with `position`, `is_goal` and `is_friction` added."""
    return filter_valid_rows(events, CHECKS).withColumns(
        {
            "position": F.coalesce("sequence_number", F.lit(_NULL_SEQUENCE_POSITION)),
            "is_goal": F.col("outcome").eqNullSafe("GOAL"),
            "is_friction": (F.col("effort_score") >= FRICTION_EFFORT_THRESHOLD)
            | (F.col("outcome") == "FAILED"),
        }
    )


def build_journey_legs(events: DataFrame) -> DataFrame:
    """Collect each journey's ordered `touchpoints` and `frictions`, with its journey-level `JOURNEY_ATTRIBUTES`.

    Each journey produces one row unless it is too large for one task. In that case it is split into consecutive
    legs, `is_whole` is false, and `next_touchpoint` is the first touchpoint of the following leg.
    """
    steps = journey_steps(events).select(*JOURNEY_KEYS, *_STEP_COLUMNS)
    return transform_with_skew_split(
        steps, find_hot_keys(steps, *JOURNEY_KEYS), _build_legs
    )


def _build_legs(deliveries: DataFrame, hot: HotKeys) -> DataFrame:
    legs = (
        assign_range_blocks(deliveries.distinct(), hot, STEP_ORDER)
        .groupBy(*JOURNEY_KEYS, BLOCK_COLUMN)
        .agg(F.sort_array(F.collect_list(F.struct(*_STEP_COLUMNS))).alias("steps"))
        .select(
            *JOURNEY_KEYS,
            F.col(BLOCK_COLUMN).alias("leg"),
            F.col("steps.touchpoint_type").alias("touchpoints"),
            F.filter("steps", lambda step: step["is_friction"])[
                "touchpoint_type"
            ].alias("frictions"),
            F.array_min("steps.event_timestamp").alias("earliest"),
            F.array_max("steps.event_timestamp").alias("latest"),
            F.element_at("steps.is_goal", -1).alias("ends_at_goal"),
        )
    )
    ordered_window = Window.partitionBy(*JOURNEY_KEYS).orderBy("leg")
    journey_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_time = F.min("earliest").over(journey_window)
    first_touchpoint = F.col("touchpoints")[0]
    return legs.select(
        *JOURNEY_KEYS,
        "leg",
        "touchpoints",
        "frictions",
        F.lead(first_touchpoint).over(ordered_window).alias("next_touchpoint"),
        (F.count("*").over(journey_window) == 1).alias("is_whole"),
        F.to_date(start_time).alias("process_date"),
        F.floor(
            seconds_between(start_time, F.max("latest").over(journey_window))
        ).alias("journey_duration"),
        F.first(first_touchpoint).over(journey_window).alias("journey_type"),
        F.last(F.element_at("touchpoints", -1))
        .over(journey_window)
        .alias("journey_stage"),
        F.last("ends_at_goal").over(journey_window).alias("completed"),
    )


def merge_journey_legs(legs: DataFrame, steps_col: str, separator: str) -> DataFrame:
    """Merge legs into one row per journey with its `JOURNEY_ATTRIBUTES`.

    The elements of the `steps_col` array are concatenated into `text` and counted in `items`.
    """
    text = F.when(F.size(steps_col) > 0, F.array_join(steps_col, separator))
    single_leg_df, multi_leg_df = split(
        legs.withColumns({"text": text, "items": F.size(steps_col)}), F.col("is_whole")
    )
    leg_texts = F.sort_array(F.collect_list(F.struct("leg", "text")))["text"]
    merged_df = multi_leg_df.groupBy(*JOURNEY_KEYS, *JOURNEY_ATTRIBUTES).agg(
        F.when(F.sum("items") > 0, F.array_join(leg_texts, separator)).alias("text"),
        F.sum("items").alias("items"),
    )
    return single_leg_df.select(*merged_df.columns).unionByName(merged_df)


def stage_visits(legs: DataFrame) -> DataFrame:
    """Count journeys by day, journey type and touchpoint.

    Of the journeys that `reached` a touchpoint, `completed` counts those that eventually completed and `dropped`
    counts those abandoned at that touchpoint.
    """
    touchpoint = F.explode(F.array_distinct("touchpoints")).alias("touchpoint_type")
    single_leg_df, multi_leg_df = (
        df.select(*JOURNEY_KEYS, *JOURNEY_ATTRIBUTES, touchpoint)
        for df in split(legs, F.col("is_whole"))
    )
    is_last_stage = F.col("journey_stage") == F.col("touchpoint_type")
    return (
        single_leg_df.unionByName(multi_leg_df.distinct())
        .groupBy("process_date", "journey_type", "touchpoint_type")
        .agg(
            F.count("*").alias("reached"),
            F.count_if("completed").alias("completed"),
            F.count_if(is_last_stage & ~F.col("completed")).alias("dropped"),
        )
    )


def build_funnel(legs: DataFrame) -> DataFrame:
    """Compute each stage's reach and drop-off counts and rates by day and journey type."""
    visits = materialize(stage_visits(legs))
    join_keys = ["process_date", "journey_type"]
    # A journey's type is its first touchpoint, so that stage's reach is the total number of journeys of the type.
    journey_totals = visits.filter("touchpoint_type = journey_type").select(
        *join_keys, F.col("reached").alias("journeys")
    )
    return visits.join(journey_totals, join_keys).selectExpr(
        *join_keys,
        "touchpoint_type",
        "reached",
        "reached / journeys AS reach_rate",
        "dropped",
        "dropped / reached AS dropoff_rate",
    )


def count_transitions(legs: DataFrame, *group_cols: str) -> DataFrame:
    """Count transitions by `group_cols`, journey type and touchpoint pair. A journey's last step has a null target."""
    next_touchpoints = F.concat(
        F.slice("touchpoints", 2, F.size("touchpoints")), F.array("next_touchpoint")
    )
    pairs = F.arrays_zip(
        F.col("touchpoints").alias("from_touchpoint"),
        next_touchpoints.alias("to_touchpoint"),
    )
    return (
        legs.select(*group_cols, "journey_type", "completed", F.inline(pairs))
        .groupBy(*group_cols, "journey_type", "from_touchpoint", "to_touchpoint")
        .agg(
            F.count("*").alias("count"),
            F.count_if("completed").alias("completed_count"),
        )
    )


def compute_transition_probabilities(legs: DataFrame) -> DataFrame:
    """Compute transition probabilities between touchpoints for each journey type.

    `is_next_best` flags each touchpoint's most frequent transition in completed journeys, excluding self-transitions.
    """
    origin_keys = ["journey_type", "from_touchpoint"]
    origin_window = Window.partitionBy(*origin_keys)
    is_candidate = (F.col("completed_count") > 0) & (
        F.col("to_touchpoint") != F.col("from_touchpoint")
    )
    sort_key = F.when(
        is_candidate, F.struct(-F.col("completed_count"), "to_touchpoint")
    )
    return (
        count_transitions(legs)
        .dropna(subset="to_touchpoint")
        .select(
            *origin_keys,
            "to_touchpoint",
            F.col("count").alias("transition_count"),
            "completed_count",
            (F.col("count") / F.sum("count").over(origin_window)).alias("probability"),
            (is_candidate & (sort_key == F.min(sort_key).over(origin_window))).alias(
                "is_next_best"
            ),
        )
    )


def compute_goal_probabilities(legs: DataFrame) -> DataFrame:
    """Compute the completion probability and expected remaining transitions per journey type and touchpoint."""
    transitions = count_transitions(legs).selectExpr(
        "journey_type AS chain",
        "from_touchpoint AS state",
        "to_touchpoint AS target",
        "count",
        "if(to_touchpoint IS NULL, completed_count, 0) AS goal_count",
    )
    column_mapping = {
        "chain": "journey_type",
        "state": "touchpoint_type",
        "visits": "step_count",
    }
    return solve_absorbing_chains(transitions).withColumnsRenamed(column_mapping)


def get_top_paths(
    legs: DataFrame, window_days: int = PATH_WINDOW_DAYS, top_n: int = TOP_PATHS
) -> DataFrame:
    """Return the most frequent paths per journey type over a trailing window, for each day with journeys.

    Path strings can be long, so counts are aggregated by hash and the text is joined back only for the top-ranked
    paths, including ties.
    """
    process_date = F.col("process_date")
    group_cols = ["process_date", "journey_type"]
    daily_counts = materialize(
        merge_journey_legs(legs, "touchpoints", PATH_SEPARATOR)
        .groupBy(*group_cols, F.col("text").alias("path"))
        .agg(F.count("*").alias("journeys"), F.count_if("completed").alias("completed"))
        .withColumn("digest", F.unhex(F.sha2("path", 256)))
    )
    candidate_paths = (
        daily_counts.withColumn(
            "process_date",
            F.explode(F.sequence(process_date, process_date + (window_days - 1))),
        )
        .join(
            F.broadcast(daily_counts.select(process_date).distinct()),
            "process_date",
            "left_semi",
        )
        .groupBy(*group_cols, "digest")
        .agg(
            F.sum("journeys").alias("journey_count"),
            F.sum("completed").alias("completed"),
        )
        .withColumn("completion_rate", F.col("completed") / F.col("journey_count"))
        .withColumn(
            "standing",
            F.rank().over(
                Window.partitionBy(*group_cols).orderBy(F.desc("journey_count"))
            ),
        )
        .filter(F.col("standing") <= top_n)
        .join(daily_counts.select("digest", "path").distinct(), "digest")
    )
    ranked_paths = top_n_per_group(
        candidate_paths,
        group_cols,
        [F.desc("journey_count"), "path"],
        top_n,
        "path_rank",
    )
    return ranked_paths.select(
        *group_cols, "path_rank", "path", "journey_count", "completion_rate"
    )
