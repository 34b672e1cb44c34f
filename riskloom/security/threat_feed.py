"""External threat feed ingestion, and correlation of its indicators with incidents and user activity."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import zero_if_null
from riskloom.functions.dates import DAY
from riskloom.operators.ordered import min_aggregate, sum_aggregate
from riskloom.operators.quality import (
    Check,
    filter_valid_rows,
    in_range,
    not_null,
    deduplicate_by_id,
    filter_invalid_rows,
)
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.operators.temporal import with_totals_as_of, with_trailing_window_stats
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.intake import feed_run
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table
from riskloom.sources.feeds import (
    DELIVERY_ORDER,
    Feed,
    parse_feeds,
    parse_strict_timestamp,
)

JOB_ID = "threat_feed_ingest"
ENTRY_CHECKS = (
    *not_null("indicator_id", "first_seen"),
    in_range("confidence_score", 0, 100),
    Check(
        "confidence_score",
        "NUMBER",
        "stated_score IS NULL OR confidence_score IS NOT NULL",
    ),
)

# Activity within this interval before or after an indicator's `first_seen` time counts as a hit.
CORRELATION_WINDOW = DAY

ENTRIES = Table(
    "history/threat_entries",
    """received_at timestamp, payload_id bigint, position int, indicator_id string, ip_address string,
    threat_category string, confidence_score double, first_seen timestamp, received_month date""",
    keys=("payload_id", "position", "received_month"),
    partition_by=("received_month",),
)
INDICATORS = Table(
    "threat_indicators",
    """indicator_id string, ip_address string, threat_category string, confidence_score double,
    first_seen timestamp, deliveries bigint""",
    keys=("indicator_id",),
)


def _parse_indicator(entry: Column) -> Column:
    return F.struct(
        entry["indicator_id"].alias("indicator_id"),
        entry["ip_address"].alias("ip_address"),
        entry["threat_category"].alias("threat_category"),
        entry["confidence_score"].alias("stated_score"),
        entry["confidence_score"].try_cast("double").alias("confidence_score"),
        parse_strict_timestamp(entry["first_seen"]).alias("first_seen"),
    )


FEED = Feed(
    "THREAT",
    "indicators",
    "indicator_id string, ip_address string, threat_category string, confidence_score string, first_seen string",
    _parse_indicator,
    needs_array=True,
)


def parse_valid_entries(payloads: DataFrame) -> DataFrame:
    return filter_valid_rows(parse_feeds(payloads, [FEED]).entries, ENTRY_CHECKS)


def get_latest_indicators(entries: DataFrame) -> DataFrame:
    """Return the latest feed entry and the entry count for each indicator."""
    latest_entry = F.max(
        F.struct(
            *DELIVERY_ORDER,
            "ip_address",
            "threat_category",
            "confidence_score",
            "first_seen",
        )
    )
    latest_indicators = entries.groupBy("indicator_id").agg(
        latest_entry.alias("last"), F.count("*").alias("deliveries")
    )
    return INDICATORS.conform(latest_indicators.select("*", "last.*"))


def with_best_indicator(incidents: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add the indicator count and highest-confidence indicator for each incident's source IP as of the event time."""
    score = F.col("confidence_score")
    confidence_sort_key = F.coalesce(-score, F.lit(math.inf)).alias("doubt")
    ranking = F.struct(confidence_sort_key, "indicator_id", "threat_category", score)
    indicators_with_ip = indicators.dropna(subset="ip_address").withColumnRenamed(
        "ip_address", "source_ip"
    )
    materialized_incidents = materialize(
        incidents.select(
            "incident_id", "event_timestamp", "severity_level", "source_ip"
        )
    )
    incidents_with_ip = materialized_incidents.filter(F.isnotnull("source_ip"))
    hot_ips = find_hot_keys(
        incidents_with_ip.select("source_ip").union(
            indicators_with_ip.select("source_ip")
        ),
        "source_ip",
    )
    aggregates = {
        0: {"indicator_count": sum_aggregate(F.lit(1)), "best": min_aggregate(ranking)}
    }
    return (
        with_totals_as_of(
            incidents_with_ip,
            "event_timestamp",
            indicators_with_ip,
            "first_seen",
            hot_ips,
            aggregates,
        )
        .unionByName(
            materialized_incidents.filter(F.isnull("source_ip")),
            allowMissingColumns=True,
        )
        .select(
            *materialized_incidents.columns,
            zero_if_null("indicator_count").alias("indicator_count"),
            "best.indicator_id",
            F.col("best.threat_category").alias("indicator_category"),
            "best.confidence_score",
        )
    )


def find_correlated_users(indicators: DataFrame, activities: DataFrame) -> DataFrame:
    """For each indicator, find users with activity from its IP address within a day of its `first_seen` time.

    A hot IP can have an unbounded number of activities, so indicators are joined to daily aggregates per IP and user
    to avoid a join explosion. Hit statistics for each match are then derived from running totals.
    """
    time_col = "event_timestamp"
    activity_type = F.col("activity_type")
    outcome_flags = {
        "failed_logins": (
            (activity_type == "LOGIN") & (F.col("auth_result") == "FAILURE")
        ).cast("int"),
        "granted_accesses": (
            (activity_type == "ACCESS") & F.col("access_granted")
        ).cast("int"),
    }
    user_ip_events = activities.dropna(subset=["user_id", "ip_address"]).withColumns(
        outcome_flags
    )
    hot_ips = find_hot_keys(user_ip_events, "ip_address")
    indicator_ips = indicators.select("ip_address").distinct()
    matched_events = salted_join(
        user_ip_events,
        indicator_ips,
        ["ip_address"],
        hot_ips,
        "activity_id",
        "left_semi",
    )
    candidate_events = materialize(
        deduplicate_by_id(
            matched_events,
            "activity_id",
            "ip_address",
            "user_id",
            time_col,
            *outcome_flags,
        )
    )

    user_days = candidate_events.groupBy(
        "ip_address", "user_id", F.to_date(time_col).alias("day")
    ).agg(F.min(time_col).alias("earliest"), F.max(time_col).alias("latest"))
    window_start, window_end = (
        F.timestamp_micros(F.unix_micros("first_seen") + sign * CORRELATION_WINDOW)
        for sign in (-1, 1)
    )
    indicator_days = indicators.withColumn(
        "day", F.explode(F.sequence(F.to_date(window_start), F.to_date(window_end)))
    )
    matches = (
        salted_join(
            user_days,
            indicator_days,
            ["ip_address", "day"],
            hot_ips,
            "user_id",
            "inner",
        )
        .filter((F.col("latest") >= window_start) & (F.col("earliest") <= window_end))
        .select(
            "ip_address",
            "user_id",
            "indicator_id",
            "confidence_score",
            window_end.alias("closes"),
        )
        .distinct()
    )
    sum_columns = {name: F.col(name) for name in outcome_flags}
    hot_keys = hot_ips.refined(candidate_events, "user_id")
    window_length = 2 * CORRELATION_WINDOW + 1
    return with_trailing_window_stats(
        matches,
        "closes",
        candidate_events,
        time_col,
        hot_keys,
        window_length,
        sum_columns,
    ).selectExpr(
        "indicator_id",
        "user_id",
        "confidence_score",
        "window_count AS hit_count",
        "window_first AS first_hit",
        "window_last AS last_hit",
        *outcome_flags,
    )


def run_threat_feed_ingest(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Ingest threat feed payloads landed since the start of the period and upsert each indicator's latest record.

    A missing feed is not treated as an error.
    """
    warehouse = context.warehouse
    with feed_run(context, JOB_ID, period) as (payloads, report):
        parsed = parse_feeds(payloads, [FEED]).materialized()
        valid_entries = filter_valid_rows(parsed.entries, ENTRY_CHECKS).withColumn(
            "received_month", F.trunc("received_at", "month")
        )
        context.together(
            lambda: warehouse.append_new(ENTRIES, valid_entries),
            lambda: context.quarantine("threat_payloads", parsed.skipped),
            lambda: context.quarantine(
                "threat_entries", filter_invalid_rows(parsed.entries, ENTRY_CHECKS)
            ),
        )
        warehouse.upsert(INDICATORS, get_latest_indicators(warehouse.read(ENTRIES)))
        report.update(compute_counters(warehouse.read(INDICATORS)))
    return report
