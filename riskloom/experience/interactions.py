"""Customer interactions: events from all channels, summarised per customer and per channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import classify_trend
from riskloom.functions.dates import preceding_days_window
from riskloom.operators.quality import (
    filter_valid_rows,
    in_range,
    not_null,
    deduplicate_by_id,
    one_of,
    filter_invalid_rows,
)
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table
from riskloom.sources.lookups import codes

JOB_ID = "customer_interactions_daily"
CHECKS = (
    *not_null("customer_id", "channel", "event_timestamp"),
    in_range("satisfaction_score", 1, 10),
    one_of("resolution_status", ["RESOLVED", "PENDING", "ESCALATED"]),
)
TREND_DAYS = 7
COUNTERS = {"interaction_volume": "sum(total_interactions)"}

DAILY = Table(
    "daily_customer_interactions",
    """process_date date, customer_id string, total_interactions bigint, channel_mix map<string,bigint>,
    preferred_channel string, avg_interaction_duration double, resolution_rate double, escalation_count bigint,
    satisfaction_trend string""",
    keys=("process_date", "customer_id"),
    partition_by=("process_date",),
)
CHANNELS = Table(
    "daily_channel_performance",
    """process_date date, channel string, interaction_count bigint, customer_count bigint, resolution_rate double,
    avg_satisfaction double, channel_type string, effectiveness_rating double, total_cost decimal(25,2)""",
    keys=("process_date", "channel"),
    partition_by=("process_date",),
)


def aggregate_channel_usage(events: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated interactions by day, customer and channel as input to both daily summaries."""
    status = F.col("resolution_status")
    process_date = F.to_date("event_timestamp").alias("process_date")
    metric_cols = "duration", status, "satisfaction_score"
    return (
        deduplicate_by_id(
            filter_valid_rows(events, CHECKS),
            "event_id",
            process_date,
            "customer_id",
            "channel",
            *metric_cols
        )
        .groupBy("process_date", "customer_id", "channel")
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(status == "RESOLVED").alias("resolved"),
            F.count_if(status == "ESCALATED").alias("escalated"),
            F.sum("duration").alias("duration_total"),
            F.count("duration").alias("durations"),
            F.sum("satisfaction_score").alias("score_total"),
            F.count("satisfaction_score").alias("scores"),
        )
    )


def summarize_daily_interactions(usage: DataFrame) -> DataFrame:
    """Summarise interactions per customer and day, comparing satisfaction with the preceding seven days."""
    interaction_count = F.sum("contacts")
    daily_metrics = usage.groupBy(*DAILY.keys).agg(
        interaction_count.alias("total_interactions"),
        F.sort_array(F.collect_list(F.struct("channel", "contacts"))).alias("mix"),
        F.try_divide(F.sum("duration_total"), F.sum("durations")).alias(
            "avg_interaction_duration"
        ),
        (F.sum("resolved") / interaction_count).alias("resolution_rate"),
        F.sum("escalated").alias("escalation_count"),
        F.sum("score_total").alias("score_total"),
        F.sum("scores").alias("scores"),
    )
    lookback_window = preceding_days_window(["customer_id"], "process_date", TREND_DAYS)
    score_sum = F.col("score_total")
    score_count = F.col("scores")
    top_channel_index = F.array_position(
        "mix.contacts", F.array_max("mix.contacts")
    ).cast("int")
    derived_cols = {
        "channel_mix": F.map_from_entries("mix"),
        "preferred_channel": F.element_at("mix.channel", top_channel_index),
        "satisfaction_trend": classify_trend(
            score_sum,
            score_count,
            F.sum(score_sum).over(lookback_window),
            F.sum(score_count).over(lookback_window),
        ),
    }
    return DAILY.conform(daily_metrics.withColumns(derived_cols))


def compute_channel_performance(usage: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute each channel's daily volume, resolution rate, satisfaction and cost."""
    daily_metrics = usage.groupBy(*CHANNELS.keys).agg(
        F.sum("contacts").alias("interaction_count"),
        F.count("*").alias("customer_count"),
        (F.sum("resolved") / F.sum("contacts")).alias("resolution_rate"),
        F.try_divide(F.sum("score_total"), F.sum("scores")).alias("avg_satisfaction"),
    )
    channel_lookup = codes(lookups, "CHANNEL").withColumnsRenamed(
        {"code": "channel", "category": "channel_type"}
    )
    cost = F.col("interaction_count") * F.col("cost_per_interaction")
    return CHANNELS.conform(
        daily_metrics.join(channel_lookup, "channel", "left").withColumn(
            "total_cost", cost
        )
    )


def run_customer_interactions(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Validate the period's interactions and summarise them per customer and per channel."""
    source = context.source
    warehouse = context.warehouse
    with context.ledger.run(JOB_ID, period) as report:
        events = source.read("interaction_events")
        usage = materialize(
            aggregate_channel_usage(
                events.filter(
                    period.with_history(TREND_DAYS).holds_time("event_timestamp")
                )
            )
        )
        written_df, *_ = context.together(
            lambda: warehouse.replace_days(
                DAILY, summarize_daily_interactions(usage), period
            ),
            lambda: warehouse.replace_days(
                CHANNELS,
                compute_channel_performance(usage, source.read("reference_data")),
                period,
            ),
            lambda: context.quarantine(
                JOB_ID, filter_invalid_rows(events, CHECKS), period, "event_timestamp"
            ),
        )
        report.update(compute_counters(written_df, COUNTERS))
    return report
