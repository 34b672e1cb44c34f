"""Customer-experience job chain: runs the interactions, feedback, journey and sentiment jobs in sequence."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.experience import feedback, interactions, journeys, sentiment
from riskloom.experience.lexicon import ALERT_SCORE
from riskloom.operators.merge import union_by_name
from riskloom.plans.chain import ChainStep, compute_daily_metrics, run_chain
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period

OUTPUTS = (
    (interactions.JOB_ID, interactions.DAILY, interactions.COUNTERS),
    (feedback.JOB_ID, feedback.SUMMARY, feedback.COUNTERS),
    (journeys.JOB_ID, journeys.ANALYSIS, journeys.COUNTERS),
    (sentiment.JOB_ID, sentiment.ANALYSIS, sentiment.COUNTERS),
)


def run_experience_chain(
    context: JobContext, period: Period, sentiment_alert_score: Decimal = ALERT_SCORE
) -> Report:
    """Run or backfill the four customer-experience jobs in order. Each processes the whole period in one pass."""
    make_step = partial(ChainStep.over, context, period)
    analyse_sentiment = partial(
        sentiment.run_sentiment_analysis, sentiment_alert_score=sentiment_alert_score
    )
    steps = [
        make_step(
            interactions.JOB_ID,
            interactions.run_customer_interactions,
            deadline_hours=2,
        ),
        make_step(
            feedback.JOB_ID,
            feedback.run_feedback_aggregation,
            needs=(interactions.JOB_ID,),
            deadline_hours=2,
        ),
        make_step(
            journeys.JOB_ID,
            journeys.run_journey_mapping,
            needs=(feedback.JOB_ID,),
            deadline_hours=2.5,
        ),
        make_step(
            sentiment.JOB_ID,
            analyse_sentiment,
            needs=(journeys.JOB_ID,),
            deadline_hours=1.5,
        ),
    ]
    return run_chain(context, "experience_chain", period, steps)


def build_experience_metrics(context: JobContext, period: Period) -> DataFrame:
    """Return each job's counters for every day of the period, with the day-over-day change and job status."""
    calendar = period.calendar(context.spark, "process_date")
    metrics = union_by_name(
        compute_daily_metrics(
            job_id, context.warehouse.read(table, period), counters, calendar
        )
        for job_id, table, counters in OUTPUTS
    )
    previous_value = F.lag("metric_value").over(
        Window.partitionBy("job_id", "metric").orderBy("process_date")
    )
    return context.ledger.with_status(
        metrics.withColumn("daily_change", F.col("metric_value") - previous_value)
    )
