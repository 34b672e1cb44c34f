"""Security query entry points. Each takes a directory of input tables and returns a DataFrame.

Results backed by a table are written to a temporary warehouse using the job's write mode, then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.merge import union_by_name
from riskloom.plans.context import JobContext
from riskloom.plans.defaults import AS_OF, REPORTING_PERIOD
from riskloom.scratch import materialize
from riskloom.security import (
    access,
    alerts,
    authentication,
    behavior,
    chain,
    threat_feed,
    threats,
)
from riskloom.sources.tables import Source


def _load_latest_indicators(source: Source) -> DataFrame:
    return threat_feed.get_latest_indicators(
        threat_feed.parse_valid_entries(source.read_optional("landed_feeds").rows)
    )


def _build_daily_threats(source: Source) -> DataFrame:
    incidents = source.read("security_incidents")
    lookups = source.read("reference_data")
    return threats.aggregate_daily_threats(
        incidents,
        threats.get_vector_sightings(incidents, lookups),
        _load_latest_indicators(source),
        lookups,
    )


def auth_analytics_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return login metrics per user and day."""
    context = JobContext.temporary(spark, sf_dir)
    authentication.run_auth_analytics(context)
    return context.warehouse.read(authentication.ANALYTICS)


def auth_risk_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return login failure rates, longest failure streaks and new device counts per user and day."""
    return authentication.compute_risk_indicators(
        Source(spark, sf_dir).read("user_activities")
    )


def auth_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's daily login volume, scored against their recent active days."""
    return authentication.detect_volume_anomalies(
        authentication.aggregate_daily_logins(
            Source(spark, sf_dir).read("user_activities")
        )
    )


def access_patterns_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return resource usage per user, day and category, with unusual access and privilege escalation flags."""
    context = JobContext.temporary(spark, sf_dir)
    access.run_access_patterns(context, as_of=AS_OF)
    return context.warehouse.read(access.PATTERNS)


def threat_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each indicator in the external threat feed."""
    context = JobContext.temporary(spark, sf_dir)
    threat_feed.run_threat_feed_ingest(context)
    return context.warehouse.read(threat_feed.INDICATORS)


def threat_intelligence_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incident metrics and trend scores per day and threat category."""
    context = JobContext.temporary(spark, sf_dir)
    threats.run_threat_intelligence(context)
    return context.warehouse.read(threats.INTELLIGENCE)


def threat_landscape_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threat dashboard summary, one row per day."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.upsert(
        threats.LANDSCAPE,
        threats.summarize_threat_landscape(_build_daily_threats(context.source)),
    )
    return context.warehouse.read(threats.LANDSCAPE)


def threat_incident_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each incident with the highest-confidence indicator for its source IP as of the event time."""
    source = Source(spark, sf_dir)
    incidents = threats.deduplicate_valid_incidents(source.read("security_incidents"))
    return threat_feed.with_best_indicator(
        incidents, materialize(_load_latest_indicators(source))
    )


def threat_access_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users with activity from an indicator's IP address within a day of its `first_seen` time."""
    source = Source(spark, sf_dir)
    return threat_feed.find_correlated_users(
        materialize(_load_latest_indicators(source)), source.read("user_activities")
    )


def behavior_baseline_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly baselines of each user's typical hours and locations."""
    context = JobContext.temporary(spark, sf_dir)
    behavior.run_baseline_build(context)
    return context.warehouse.read(behavior.BASELINES)


def behavior_profiles_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily user profiles, each scored against the baseline in effect that day."""
    context = JobContext.temporary(spark, sf_dir)
    behavior.run_behavior_profiles(context)
    return context.warehouse.read(behavior.PROFILES)


def behavior_baseline_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's current baseline after applying refreshes for all high-confidence behaviour changes."""
    context = JobContext.temporary(spark, sf_dir)
    hourly_activity = behavior.aggregate_hourly_activity(
        context.source.read("user_activities")
    )
    baselines = materialize(behavior.build_weekly_baselines(hourly_activity))
    profiles = materialize(behavior.build_daily_profiles(hourly_activity, baselines))
    behavior.refresh_current_baselines(
        context.warehouse,
        baselines,
        behavior.build_baseline_refreshes(profiles, hourly_activity),
    )
    return context.warehouse.read(behavior.CURRENT_BASELINES)


def security_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return privilege escalation, critical threat and behavioural anomaly alerts for all dates."""
    context = JobContext.temporary(spark, sf_dir)
    activities = context.source.read("user_activities")
    lookups = context.source.read("reference_data")
    access_events, _ = access.validate_access_events(activities, AS_OF)
    hourly_activity = behavior.aggregate_hourly_activity(activities)
    alert_dfs = [
        access.build_escalation_alerts(
            access.flag_usage_anomalies(
                access.aggregate_daily_usage(access_events, lookups)
            )
        ),
        threats.build_critical_threat_alerts(_build_daily_threats(context.source)),
        behavior.build_anomaly_alerts(
            behavior.build_daily_profiles(
                hourly_activity, behavior.build_weekly_baselines(hourly_activity)
            )
        ),
    ]
    context.warehouse.append_new(alerts.ALERTS, union_by_name(alert_dfs))
    return context.warehouse.read(alerts.ALERTS).drop("subject")


def security_chain_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the four security jobs in dependency order and return their daily counters."""
    context = JobContext.temporary(spark, sf_dir)
    chain.run_security_chain(context, REPORTING_PERIOD)
    return chain.compute_security_metrics(context, REPORTING_PERIOD)
