"""Source freshness: each source's row count for the previous day and the age of its latest event."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import seconds_between
from riskloom.operators.merge import union_by_name
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.sinks.warehouse import Table
from riskloom.sources.tables import Source

STREAM_LAG_SECONDS = 300
DAILY_LAG_SECONDS = 86_400

# Each source's event-time column and the lag beyond which it is stale.
SOURCES = {
    "transaction_events": ("transaction_timestamp", STREAM_LAG_SECONDS),
    "pattern_insights": ("insight_timestamp", STREAM_LAG_SECONDS),
    "user_activities": ("event_timestamp", DAILY_LAG_SECONDS),
    "security_incidents": ("event_timestamp", DAILY_LAG_SECONDS),
    "interaction_events": ("event_timestamp", DAILY_LAG_SECONDS),
    "feedback_responses": ("submission_date", DAILY_LAG_SECONDS),
    "landed_feeds": ("received_at", DAILY_LAG_SECONDS),
}

FRESHNESS = Table(
    "source_freshness",
    """source_name string, row_count bigint, last_day_rows bigint, newest_event timestamp, lag_seconds bigint,
    is_stale boolean""",
    keys=("source_name",),
)


def compute_freshness(source: Source, run_time: datetime) -> DataFrame:
    """Return freshness metrics per source. Events after `run_time` are counted but ignored when computing lag."""
    previous_day = Period.of_day(run_time.date() - timedelta(1))
    lag = F.floor(seconds_between("newest_event", F.lit(run_time)))
    return union_by_name(
        source.read(table)
        .agg(
            F.lit(table).alias("source_name"),
            F.count("*").alias("row_count"),
            F.count_if(previous_day.holds_time(time_col)).alias("last_day_rows"),
            F.max(F.when(F.col(time_col) <= run_time, F.col(time_col))).alias(
                "newest_event"
            ),
        )
        .withColumns(
            {"lag_seconds": lag, "is_stale": F.coalesce(lag > max_lag, F.lit(True))}
        )
        for table, (time_col, max_lag) in SOURCES.items()
    )


def run_freshness_check(context: JobContext, run_time: datetime) -> Report:
    """Publish each source's volume and lag at `run_time`, and report stale sources."""
    with context.ledger.run("source_freshness") as report:
        context.warehouse.publish(
            FRESHNESS, compute_freshness(context.source, run_time)
        )
        counters = {
            "stale_sources": "sort_array(collect_list(if(is_stale, source_name, NULL)))"
        }
        report.update(compute_counters(context.warehouse.read(FRESHNESS), counters))
    return report
