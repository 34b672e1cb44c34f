"""Unified customer feedback table: survey responses, contact-centre messages and social posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.experience import interactions, sentiment, social
from riskloom.operators.merge import union_by_name
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.sinks.warehouse import Table

ITEMS = Table(
    "feedback_items",
    """source_name string, source_id bigint, item_index int, customer_id string, channel string,
    event_timestamp timestamp, score int, feedback_text string, total_interactions bigint, preferred_channel string,
    process_date date""",
    keys=("source_name", "source_id", "item_index"),
    partition_by=("process_date",),
)


def build_feedback_items(
    responses: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return one row per raw feedback item, enriched with the customer's same-day interaction summary if available."""
    survey_responses = responses.selectExpr(
        "'SURVEY' AS source_name",
        "response_id AS source_id",
        "customer_id",
        "channel_source AS channel",
        "submission_date AS event_timestamp",
        "response_value AS score",
        "response_text AS feedback_text",
    )
    messages = sentiment.filter_message_events(events).selectExpr(
        "'CONTACT' AS source_name",
        "event_id AS source_id",
        "customer_id",
        "channel",
        "event_timestamp",
        "satisfaction_score AS score",
        "message_content AS feedback_text",
    )
    posts = mentions.selectExpr(
        "'SOCIAL' AS source_name",
        "payload_id AS source_id",
        "post_index AS item_index",
        "platform AS channel",
        "post_timestamp AS event_timestamp",
        "content AS feedback_text",
        "post_date AS process_date",
    )
    hot_keys = find_hot_keys(union_by_name([survey_responses, messages]), "customer_id")
    direct_feedback = union_by_name([survey_responses, messages.distinct()])
    dated_feedback = direct_feedback.withColumns(
        {"item_index": F.lit(0), "process_date": F.to_date("event_timestamp")}
    )
    daily_interactions = interactions.summarize_daily_interactions(
        interactions.aggregate_channel_usage(events)
    )
    return ITEMS.conform(
        union_by_name(
            [
                salted_join(
                    dated_feedback,
                    daily_interactions,
                    interactions.DAILY.keys,
                    hot_keys,
                    "source_id",
                ),
                posts,
            ]
        )
    )


def run_feedback_items(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Write the period's survey responses, messages and social posts to one table partitioned by day."""
    source = context.source
    with context.ledger.run("feedback_sources_union", period) as report:
        payloads, read_errors = source.read_optional("landed_feeds")
        items = build_feedback_items(
            source.read("feedback_responses").filter(
                period.holds_time("submission_date")
            ),
            source.read("interaction_events").filter(
                period.holds_time("event_timestamp")
            ),
            social.deduplicate_posts(social.parse_posts(payloads)),
        )
        report.update(
            compute_counters(context.warehouse.replace_days(ITEMS, items, period)),
            unreadable_files=len(read_errors),
        )
    return report
