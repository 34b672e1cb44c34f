"""Sentiment analysis of customer messages, with downstream alerts, profiles, trends and dashboard metrics."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.experience import lexicon, social
from riskloom.functions.arithmetic import (
    zero_if_null,
    percentage,
    rounded_stddev,
    rounded_mean,
    classify_trend,
)
from riskloom.functions.dates import preceding_days_window
from riskloom.functions.grading import first_matching_label
from riskloom.functions.text import joined, explode_delimited
from riskloom.operators.quality import (
    filter_valid_rows,
    length_in_range,
    not_null,
    deduplicate_by_id,
    filter_invalid_rows,
)
from riskloom.operators.ranking import mode
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table

JOB_ID = "sentiment_analysis_daily"
CHECKS = (
    *not_null("customer_id", "event_timestamp"),
    length_in_range("message_content", 1, lexicon.MAX_TEXT_LENGTH),
)
TREND_DAYS = 7

# Inclusive upper bounds on the score for each alert type, and on a customer's mean score for each risk level.
EXTREMELY_NEGATIVE = Decimal("-0.7")
HIGHLY_NEGATIVE = Decimal("-0.4")
RISK_UPPER_BOUNDS = {"HIGH": Decimal("-0.5"), "MEDIUM": Decimal("-0.2")}
COUNTERS = {
    "negative_sentiment_alerts": "count_if(alert_threshold_met)",
    "sentiment_trend_changes": "count_if(trend_direction <> 'STABLE')",
}

ANALYSIS = Table(
    "daily_sentiment_analysis",
    """process_date date, customer_id string, channel string, sentiment_score decimal(4,3),
    sentiment_category string, emotion_indicators string, topic_categories string, trend_direction string,
    alert_threshold_met boolean""",
    keys=("process_date", "customer_id", "channel"),
    partition_by=("process_date",),
)
ALERTS = Table(
    "sentiment_alerts",
    """alert_date date, customer_id string, affected_channels string, alert_type string, severity string,
    recommended_action string, sentiment_score decimal(4,3), emotion_indicators string""",
    keys=("alert_date", "customer_id", "affected_channels"),
    partition_by=("alert_date",),
)
PROFILES = Table(
    "customer_sentiment_profiles",
    """customer_id string, profile_date date, avg_sentiment decimal(4,3), sentiment_volatility double,
    dominant_emotion string, risk_level string""",
    keys=("customer_id", "profile_date"),
    partition_by=("profile_date",),
)
TRENDS = Table(
    "sentiment_trends",
    """trend_date date, channel string, topic_category string, sentiment_movement string, volume_change bigint,
    alert_generated boolean""",
    keys=("trend_date", "channel", "topic_category"),
)
DASHBOARD = Table(
    "sentiment_dashboard_metrics",
    """metric_date date, customer_communications bigint, social_mentions bigint, total_analyzed bigint,
    critical_alerts bigint, avg_sentiment_score decimal(4,3), negative_pct decimal(5,2), positive_pct decimal(5,2)""",
    keys=("metric_date",),
)


def filter_message_events(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("message_content"))


def score_messages(
    events: DataFrame, lookups: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each valid message's lexicon hits, score, category, emotions and topics, plus any `extra_cols`."""
    process_date = F.to_date("event_timestamp").alias("process_date")
    channel = F.coalesce("channel", F.lit("UNKNOWN")).alias("channel")
    valid_events = filter_valid_rows(filter_message_events(events), CHECKS)
    messages = deduplicate_by_id(
        valid_events,
        "event_id",
        "customer_id",
        process_date,
        channel,
        "message_content",
        *extra_cols
    )
    score = zero_if_null(
        F.try_divide(
            lexicon.net_hits(), F.col("positive_hits") + F.col("negative_hits")
        )
    )
    sentiment_cols = {
        "sentiment_score": score,
        "sentiment_category": lexicon.sentiment_category(score),
    }
    return lexicon.with_lexicon_hits(messages, "message_content", lookups).withColumns(
        sentiment_cols
    )


def daily_sentiment(
    messages: DataFrame, alert_score: Decimal = lexicon.ALERT_SCORE
) -> DataFrame:
    """Aggregate scored messages by day, customer and channel, and compare with the customer's previous seven days."""
    emotions, topics = (
        F.array_distinct(F.flatten(F.collect_set(column)))
        for column in ("emotions", "topics")
    )
    daily = messages.groupBy(*ANALYSIS.keys).agg(
        lexicon.pooled_score().alias("sentiment_score"),
        lexicon.sentiment_category(F.sum(lexicon.net_hits())).alias(
            "sentiment_category"
        ),
        joined(F.sort_array(emotions)).alias("emotion_indicators"),
        joined(F.sort_array(topics)).alias("topic_categories"),
    )
    score = F.col("sentiment_score")
    prior_days = preceding_days_window(["customer_id"], "process_date", TREND_DAYS)
    direction = classify_trend(
        score, F.lit(1), F.sum(score).over(prior_days), F.count(score).over(prior_days)
    )
    return daily.withColumns(
        {"trend_direction": direction, "alert_threshold_met": score <= alert_score}
    )


def build_negative_alerts(analysis: DataFrame) -> DataFrame:
    """Build an alert with a severity and recommended action for each row that met the alert threshold."""
    is_extremely_negative, is_highly_negative = (
        F.col("sentiment_score") <= threshold
        for threshold in (EXTREMELY_NEGATIVE, HIGHLY_NEGATIVE)
    )
    is_declining = F.col("trend_direction") == "DECLINING"
    alert_type_rules = {
        "EXTREMELY_NEGATIVE": is_extremely_negative,
        "HIGHLY_NEGATIVE": is_highly_negative,
        "NEGATIVE_TREND": is_declining,
    }
    action_rules = {
        "IMMEDIATE_ESCALATION": is_extremely_negative,
        "PROACTIVE_OUTREACH": is_highly_negative,
    }
    return analysis.filter("alert_threshold_met").withColumns(
        {
            "alert_date": F.date_add("process_date", 1),
            "affected_channels": F.col("channel"),
            "alert_type": first_matching_label(alert_type_rules, "ATTENTION_REQUIRED"),
            "severity": F.when(is_extremely_negative, "CRITICAL").otherwise("HIGH"),
            "recommended_action": first_matching_label(action_rules, "MONITOR_CLOSELY"),
        }
    )


def customer_profiles(analysis: DataFrame) -> DataFrame:
    """Build daily customer profiles across channels: mean score, volatility, dominant emotion and risk level."""
    keys = list(PROFILES.keys)
    score = F.col("sentiment_score")
    daily = analysis.withColumnRenamed("process_date", "profile_date")
    risk_rules = {
        level: F.sum(score) <= F.count(score) * threshold
        for level, threshold in RISK_UPPER_BOUNDS.items()
    }
    sentiment_stats = daily.groupBy(*keys).agg(
        rounded_mean(score, 3).alias("avg_sentiment"),
        rounded_stddev(score, 3).alias("sentiment_volatility"),
        first_matching_label(risk_rules, "LOW").alias("risk_level"),
    )
    emotions = daily.select(
        *keys, explode_delimited("emotion_indicators").alias("emotion")
    )
    return sentiment_stats.join(
        mode(emotions, keys, "emotion", "dominant_emotion"), keys, "left"
    )


def compute_topic_trends(analysis: DataFrame) -> DataFrame:
    """Compare each channel's topics with the channel-wide score a week earlier and volume a day earlier."""
    daily = analysis.withColumnRenamed("process_date", "trend_date")
    join_keys = ["trend_date", "channel"]
    aggs = F.sum("sentiment_score").alias("total"), F.count("*").alias("rows")
    channel_totals = daily.groupBy(*join_keys).agg(F.struct(*aggs).alias("totals"))

    def lag_channel_totals(days: int, alias: str) -> DataFrame:
        return channel_totals.withColumn(
            "trend_date", F.date_add("trend_date", days)
        ).withColumnRenamed("totals", alias)

    direction = classify_trend(
        F.col("total"), F.col("rows"), F.col("last_week.total"), F.col("last_week.rows")
    )
    return (
        daily.withColumn("topic_category", explode_delimited("topic_categories"))
        .groupBy(*TRENDS.keys)
        .agg(*aggs, F.bool_or("alert_threshold_met").alias("alert_generated"))
        .join(lag_channel_totals(TREND_DAYS, "last_week"), join_keys, "left")
        .join(lag_channel_totals(1, "yesterday"), join_keys, "left")
        .withColumns(
            {
                "sentiment_movement": direction,
                "volume_change": F.col("rows") - zero_if_null("yesterday.rows"),
            }
        )
    )


def dashboard(analysis: DataFrame, events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build one row of dashboard metrics for each day with at least one message or social mention."""
    category = F.col("sentiment_category")
    row_count = F.count("*")
    message_counts = (
        filter_message_events(events)
        .groupBy(F.to_date("event_timestamp").alias("metric_date"))
        .agg(F.count_distinct("event_id").alias("customer_communications"))
    )
    mention_counts = mentions.groupBy(F.col("post_date").alias("metric_date")).agg(
        row_count.alias("social_mentions")
    )
    sentiment_stats = analysis.groupBy(F.col("process_date").alias("metric_date")).agg(
        row_count.alias("total_analyzed"),
        F.count_if("alert_threshold_met").alias("critical_alerts"),
        rounded_mean("sentiment_score", 3).alias("avg_sentiment_score"),
        percentage(F.count_if(category == "NEGATIVE"), row_count).alias("negative_pct"),
        percentage(F.count_if(category == "POSITIVE"), row_count).alias("positive_pct"),
    )
    metrics = message_counts.join(mention_counts, "metric_date", "full").join(
        sentiment_stats, "metric_date", "left"
    )
    return metrics.fillna(
        0,
        [
            "customer_communications",
            "social_mentions",
            "total_analyzed",
            "critical_alerts",
        ],
    )


def run_sentiment_analysis(
    context: JobContext,
    period: Period = ALL_DAYS,
    sentiment_alert_score: Decimal = lexicon.ALERT_SCORE,
) -> Report:
    """Ingest social posts, score the period's messages, and update alerts, profiles, trends and the dashboard."""
    source = context.source
    warehouse = context.warehouse
    timestamp_col = "event_timestamp"
    with context.ledger.run(JOB_ID, period) as report:
        events = source.read("interaction_events")
        recent_events = events.filter(
            period.with_history(TREND_DAYS).holds_time(timestamp_col)
        )
        messages = score_messages(recent_events, source.read("reference_data"))
        analysis_with_history, *_ = context.together(
            lambda: materialize(daily_sentiment(messages, sentiment_alert_score)),
            lambda: social.run_social_ingest(context, period),
            lambda: context.quarantine(
                JOB_ID,
                filter_invalid_rows(filter_message_events(events), CHECKS),
                period,
                timestamp_col,
            ),
        )
        analysis = analysis_with_history.filter(period.holds_day("process_date"))
        metrics = dashboard(
            analysis,
            events.filter(period.holds_time(timestamp_col)),
            warehouse.read(social.MENTIONS, period),
        )
        context.together(
            lambda: warehouse.replace_days(ANALYSIS, analysis, period),
            lambda: warehouse.append_new(ALERTS, build_negative_alerts(analysis)),
            lambda: warehouse.upsert(PROFILES, customer_profiles(analysis)),
            lambda: warehouse.upsert(
                TRENDS,
                compute_topic_trends(analysis_with_history).filter(
                    period.holds_day("trend_date")
                ),
            ),
            lambda: warehouse.upsert(DASHBOARD, metrics),
            lambda: report.update(compute_counters(analysis, COUNTERS)),
        )
    return report
