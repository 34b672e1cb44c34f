"""Threat intelligence: daily incident metrics by category, with trend scores and external feed indicator counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import share_of
from riskloom.functions.dates import preceding_days_window
from riskloom.functions.grading import map_lookup
from riskloom.operators.quality import (
    filter_valid_rows,
    not_null,
    one_of,
    filter_invalid_rows,
)
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.security.alerts import ALERTS, build_alerts
from riskloom.security.threat_feed import INDICATORS, run_threat_feed_ingest
from riskloom.sinks.warehouse import Table
from riskloom.sources.lookups import categorize, codes

JOB_ID = "threat_intelligence_daily"

# Numeric score for each severity level, on a scale of 0 to 10.
SEVERITY_SCORES = {"LOW": 2, "MEDIUM": 5, "HIGH": 8, "CRITICAL": 10}
CRITICAL_SEVERITY = 8
ALERT_SEVERITY = 9
HIGH_CONFIDENCE = 80
TREND_DAYS = 7

CHECKS = (
    *not_null("incident_id", "severity_level", "event_timestamp"),
    one_of("severity_level", SEVERITY_SCORES),
)
COUNTERS = {
    "critical_threats": f"count_if(avg_severity >= {CRITICAL_SEVERITY})",
    "new_threat_vectors": "count_if(new_threat_vectors > 0)",
}

SIGHTINGS = Table(
    "history/threat_vectors",
    "process_date date, threat_category string, threat_vector string",
    partition_by=("process_date",),
)
INTELLIGENCE = Table(
    "daily_threat_intelligence",
    """process_date date, threat_category string, incident_count bigint, avg_severity double,
    high_confidence_indicators bigint, new_threat_vectors bigint, mitigation_effectiveness double,
    trend_score double""",
    keys=("process_date", "threat_category"),
    partition_by=("process_date",),
)
LANDSCAPE = Table(
    "threat_landscape_summary",
    "summary_date date, total_threats bigint, critical_threats bigint, new_vectors bigint, trend_score double",
    keys=("summary_date",),
)


def deduplicate_valid_incidents(incidents: DataFrame) -> DataFrame:
    """Return valid incidents, deduplicated on all columns because different incidents can share an ID."""
    return filter_valid_rows(incidents, CHECKS).distinct()


def _categorize_incidents(
    incidents: DataFrame, lookups: DataFrame, period: Period
) -> DataFrame:
    period_incidents = incidents.filter(period.holds_time("event_timestamp"))
    with_process_date = period_incidents.withColumn(
        "process_date", F.to_date("event_timestamp")
    )
    return categorize(
        with_process_date,
        "incident_type",
        codes(lookups, "THREAT"),
        "threat_category",
        "OTHER",
    )


def get_vector_sightings(
    incidents: DataFrame, lookups: DataFrame, period: Period = ALL_DAYS
) -> DataFrame:
    """Return the distinct threat vectors per day and category."""
    incidents_with_vector = filter_valid_rows(incidents, CHECKS).dropna(
        subset="threat_vector"
    )
    return SIGHTINGS.conform(
        _categorize_incidents(incidents_with_vector, lookups, period)
    ).distinct()


def aggregate_daily_threats(
    incidents: DataFrame,
    sightings: DataFrame,
    indicators: DataFrame,
    lookups: DataFrame,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Aggregate the period's incidents by day and threat category, scoring the trend against the preceding days."""
    keys = list(INTELLIGENCE.keys)
    trailing_count = F.sum("incident_count").over(
        preceding_days_window(["threat_category"], "process_date", TREND_DAYS)
    )
    daily_stats = (
        _categorize_incidents(
            deduplicate_valid_incidents(incidents),
            lookups,
            period.with_history(TREND_DAYS),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("incident_count"),
            F.avg(map_lookup("severity_level", SEVERITY_SCORES)).alias("avg_severity"),
            share_of(F.col("mitigation_status") == "MITIGATED").alias(
                "mitigation_effectiveness"
            ),
        )
        .withColumn(
            "trend_score", TREND_DAYS * F.col("incident_count") / trailing_count
        )
    )
    new_vector_counts = (
        sightings.withColumn(
            "first_day", F.min("process_date").over(Window.partitionBy("threat_vector"))
        )
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("process_date") == F.col("first_day")).alias(
                "new_threat_vectors"
            )
        )
    )
    high_confidence_counts = (
        indicators.filter(F.col("confidence_score") >= HIGH_CONFIDENCE)
        .groupBy(F.to_date("first_seen").alias("process_date"), "threat_category")
        .agg(F.count("*").alias("high_confidence_indicators"))
    )
    joined = daily_stats.join(new_vector_counts, keys, "left").join(
        high_confidence_counts, keys, "left"
    )
    intelligence = joined.fillna(
        0, ["new_threat_vectors", "high_confidence_indicators"]
    )
    return INTELLIGENCE.conform(intelligence).filter(period.holds_day("process_date"))


def summarize_threat_landscape(intelligence: DataFrame) -> DataFrame:
    """Roll up per-category threat metrics into one row per day."""
    return intelligence.groupBy(F.col("process_date").alias("summary_date")).agg(
        F.count("*").alias("total_threats"),
        F.expr(COUNTERS["critical_threats"]).alias("critical_threats"),
        F.sum("new_threat_vectors").alias("new_vectors"),
        F.avg("trend_score").alias("trend_score"),
    )


def build_critical_threat_alerts(intelligence: DataFrame) -> DataFrame:
    alert_columns = {
        "threat_category": F.col("threat_category"),
        "severity_level": F.lit("CRITICAL"),
    }
    return build_alerts(
        intelligence.filter(F.col("avg_severity") >= ALERT_SEVERITY),
        "CRITICAL_THREAT",
        JOB_ID,
        **alert_columns,
    )


def run_threat_intelligence(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Ingest the threat feed, score the period's incidents by category, alert, and upsert the landscape summary."""
    source = context.source
    warehouse = context.warehouse
    with context.ledger.run(JOB_ID, period) as report:
        incidents = source.read("security_incidents")
        lookups = source.read("reference_data")
        sightings, *_ = context.together(
            lambda: context.history(
                SIGHTINGS,
                period,
                lambda history_period: get_vector_sightings(
                    incidents, lookups, history_period
                ),
            ),
            lambda: run_threat_feed_ingest(context, period),
            lambda: context.quarantine(
                JOB_ID,
                filter_invalid_rows(incidents, CHECKS),
                period,
                "event_timestamp",
            ),
        )
        daily_threats = aggregate_daily_threats(
            incidents, sightings, warehouse.read(INDICATORS), lookups, period
        )
        intelligence = warehouse.replace_days(INTELLIGENCE, daily_threats, period)
        context.together(
            lambda: warehouse.append_new(
                ALERTS, build_critical_threat_alerts(intelligence)
            ),
            lambda: warehouse.upsert(
                LANDSCAPE, summarize_threat_landscape(intelligence)
            ),
            lambda: report.update(compute_counters(intelligence, COUNTERS)),
        )
    return report
