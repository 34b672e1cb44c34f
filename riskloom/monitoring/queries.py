"""Entry points for the monitoring checks. Each takes a directory of input tables and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.monitoring import data_quality, delays, freshness, rule_trials
from riskloom.plans.context import JobContext
from riskloom.plans.defaults import AS_OF, RUN_TIME
from riskloom.sources.tables import Source


def data_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pass and fail counts for every declared check, with a score per table."""
    context = JobContext.temporary(spark, sf_dir)
    data_quality.run_quality_report(context)
    return context.warehouse.read(data_quality.REPORT)


def date_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pass and fail counts for the date plausibility and ordering checks."""
    return data_quality.build_quality_report(
        Source(spark, sf_dir), data_quality.date_checks(AS_OF)
    )


def processing_delay_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the transactions that exceeded the delay limit, per hour and real-time job."""
    return delays.hourly_delays(Source(spark, sf_dir).read("transaction_events"))


def source_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's row count for the previous day and the age of its latest event."""
    return freshness.compute_freshness(Source(spark, sf_dir), RUN_TIME)


def rule_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the findings that each of five proposed rule and threshold changes would add and remove."""
    context = JobContext.temporary(spark, sf_dir)
    rule_trials.run_rule_trials(context, AS_OF)
    return context.warehouse.read(rule_trials.IMPACT)
