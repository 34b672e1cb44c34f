"""Journey sentiment: an overall score per journey and the touchpoint where sentiment first drops."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.experience.journey_paths import JOURNEY_KEYS, STEP_ORDER, journey_steps
from riskloom.experience.journeys import read_active_session_events
from riskloom.experience.lexicon import ALERT_SCORE, net_hits
from riskloom.experience.sentiment import score_messages
from riskloom.functions.arithmetic import zero_if_null
from riskloom.operators.ordered import with_lag_and_lead
from riskloom.operators.skew import find_hot_keys
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table

JOB_ID = "journey_sentiment_daily"

JOURNEY_SENTIMENT = Table(
    "daily_journey_sentiment",
    """customer_id string, session_id string, process_date date, journey_type string, completion_status string,
    message_count bigint, sentiment_score double, drop_event_id bigint, drop_stage string""",
    keys=JOURNEY_KEYS,
    partition_by=("process_date",),
)
ALERTS = Table(
    "sentiment_drop_alerts",
    JOURNEY_SENTIMENT.columns,
    (*JOURNEY_KEYS, "process_date"),
    JOURNEY_SENTIMENT.partition_by,
)


def compute_journey_sentiment(
    events: DataFrame, lookups: DataFrame, alert_score: Decimal = ALERT_SCORE
) -> DataFrame:
    """Compute each journey's sentiment score across all its messages, and find its first sentiment drop.

    The score is null for journeys without messages. A drop is a message scoring at or below `alert_score` directly
    after one scoring above it, so the first message never counts as a drop.
    """
    steps = journey_steps(events)
    journeys = steps.groupBy(*JOURNEY_KEYS).agg(
        F.to_date(F.min("event_timestamp")).alias("process_date"),
        F.min(F.struct(*STEP_ORDER, "touchpoint_type"))["touchpoint_type"].alias(
            "journey_type"
        ),
        F.max(F.struct(*STEP_ORDER, "is_goal"))["is_goal"].alias("completed"),
    )

    messages = materialize(
        score_messages(
            steps, lookups, "session_id", *STEP_ORDER[:-1], "touchpoint_type"
        )
    )
    score = F.col("sentiment_score")
    threshold = float(alert_score)
    messages_with_lag = with_lag_and_lead(
        messages, find_hot_keys(messages, *JOURNEY_KEYS), STEP_ORDER, score
    )
    first_drop = F.min(
        F.when(
            (score <= threshold) & (F.col("previous") > threshold),
            F.struct(*STEP_ORDER, "touchpoint_type"),
        )
    )
    total_hits = F.sum(F.col("positive_hits") + F.col("negative_hits"))
    sentiment_metrics = messages_with_lag.groupBy(*JOURNEY_KEYS).agg(
        F.count("*").alias("message_count"),
        zero_if_null(F.try_divide(F.sum(net_hits()), total_hits)).alias(
            "sentiment_score"
        ),
        first_drop["event_id"].alias("drop_event_id"),
        first_drop["touchpoint_type"].alias("drop_stage"),
    )
    status = F.when(F.col("completed"), "COMPLETED").otherwise("ABANDONED")
    scored_journeys = journeys.join(
        sentiment_metrics, list(JOURNEY_KEYS), "left"
    ).fillna({"message_count": 0})
    return JOURNEY_SENTIMENT.conform(
        scored_journeys.withColumn("completion_status", status)
    )


def run_journey_sentiment(
    context: JobContext,
    period: Period = ALL_DAYS,
    sentiment_alert_score: Decimal = ALERT_SCORE,
) -> Report:
    """Score sentiment for journeys that started in the period, and write an alert for each one with a drop."""
    warehouse = context.warehouse
    lookups = context.source.read("reference_data")
    with context.ledger.run(JOB_ID, period) as report:
        scored_journeys = compute_journey_sentiment(
            read_active_session_events(context, period), lookups, sentiment_alert_score
        )
        written_df = warehouse.replace_days(JOURNEY_SENTIMENT, scored_journeys, period)
        warehouse.append_new(ALERTS, written_df.dropna(subset="drop_stage"))
        report.update(
            compute_counters(written_df, {"sentiment_drops": "count(drop_stage)"})
        )
    return report
