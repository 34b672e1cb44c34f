"""Orchestration of the daily authentication, access, threat and behaviour jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.merge import union_by_name
from riskloom.plans.chain import ChainStep, compute_daily_metrics, run_chain
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.security import access, authentication, behavior, threats

OUTPUTS = (
    (authentication.JOB_ID, authentication.ANALYTICS, {}),
    (access.JOB_ID, access.PATTERNS, access.COUNTERS),
    (threats.JOB_ID, threats.INTELLIGENCE, threats.COUNTERS),
    (behavior.JOB_ID, behavior.PROFILES, behavior.COUNTERS),
)


def run_security_chain(context: JobContext, period: Period) -> Report:
    """Run or backfill the four security jobs in dependency order. Each processes the whole period in one pass."""
    make_step = partial(ChainStep.over, context, period)
    steps = [
        make_step(
            authentication.JOB_ID, authentication.run_auth_analytics, deadline_hours=2
        ),
        make_step(
            access.JOB_ID,
            access.run_access_patterns,
            needs=(authentication.JOB_ID,),
            deadline_hours=2,
        ),
        make_step(threats.JOB_ID, threats.run_threat_intelligence, deadline_hours=1.5),
        make_step(
            behavior.JOB_ID,
            behavior.run_behavior_profiles,
            needs=(access.JOB_ID, threats.JOB_ID),
            deadline_hours=2,
        ),
    ]
    return run_chain(context, "security_chain", period, steps)


def compute_security_metrics(context: JobContext, period: Period) -> DataFrame:
    """Compute each job's counters for every day in the period, with the job's latest status for that day."""
    calendar = period.calendar(context.spark, "process_date")
    metrics = union_by_name(
        compute_daily_metrics(
            job_id, context.warehouse.read(table, period), counters, calendar
        )
        for job_id, table, counters in OUTPUTS
    )
    return context.ledger.with_status(
        metrics.withColumn("metric_value", F.col("metric_value").cast("decimal(18,2)"))
    )
