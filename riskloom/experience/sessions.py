"""Sessionize each customer's contacts across channels, splitting sessions when inactivity exceeds the gap."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import zero_if_null
from riskloom.functions.dates import (
    DAY,
    SECOND,
    micros_between,
    slot_start,
    window_start,
)
from riskloom.operators.ordered import with_lag_and_lead
from riskloom.operators.quality import (
    filter_valid_rows,
    not_null,
    deduplicate_by_id,
    filter_invalid_rows,
)
from riskloom.operators.skew import HotKeys, transform_with_skew_split, find_hot_keys
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table
from riskloom.streaming.batches import MicroBatch
from riskloom.streaming.pruning import time_ranges
from riskloom.streaming.runner import StreamJob, run_stream

GAP_SECONDS = 1800
CONTACT_COLUMNS = ("event_id", "customer_id", "event_timestamp", "channel")
CHECKS = not_null(*CONTACT_COLUMNS)

# Timestamp, event ID and channel of a session's first and last contact.
_SESSION_START_COLUMNS = ("session_start", "first_event_id", "first_channel")
_SESSION_END_COLUMNS = ("session_end", "last_event_id", "last_channel")

JOURNAL = Table(
    "journals/session_contacts",
    "event_id bigint, customer_id string, event_timestamp timestamp, channel string, event_date date, batch_id bigint",
    keys=("event_id",),
    partition_by=("event_date",),
)
SESSIONS = Table(
    "interaction_sessions",
    """customer_id string, session_start timestamp, session_end timestamp, event_count bigint, channel_count bigint,
    first_channel string, last_channel string, channels array<string>, first_event_id bigint, last_event_id bigint,
    end_date date, retracted boolean, batch_id bigint""",
    keys=("customer_id", "session_start", "session_end"),
    partition_by=("end_date",),
)
JOB = StreamJob(
    "interaction_sessions_stream",
    trigger="5 minutes",
    event_time="event_timestamp",
    watermark="30 seconds",
    output=SESSIONS,
    counters={"multi_channel_sessions": "count_if(channel_count > 1)"},
)


def _merge_session_parts(fragments: DataFrame, group_column: str) -> DataFrame:
    """Merge partial sessions per customer and group. Contacts, fragments and stored sessions share one schema."""
    return (
        fragments.groupBy("customer_id", group_column)
        .agg(
            F.min(F.struct(*_SESSION_START_COLUMNS)).alias("opening"),
            F.max(F.struct(*_SESSION_END_COLUMNS)).alias("closing"),
            F.sum("event_count").alias("event_count"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("channels")))).alias(
                "channels"
            ),
        )
        .select("customer_id", "opening.*", "closing.*", "event_count", "channels")
    )


def build_session_fragments(
    contacts: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate deduplicated contacts into gap-sized time slots, which cannot span two sessions.

    Even a hot customer has only one row per slot, so `merge_into_sessions` can sort each customer in a single task.
    """
    contact_columns = F.col("event_timestamp"), F.col("event_id"), F.col("channel")
    fragments = contacts.withColumns(
        {
            **dict(zip(_SESSION_START_COLUMNS, contact_columns)),
            **dict(zip(_SESSION_END_COLUMNS, contact_columns)),
            "event_count": F.lit(1),
            "channels": F.array("channel"),
            "slot": slot_start(
                F.unix_micros("event_timestamp"), gap_seconds * SECOND + 1
            ),
        }
    )
    return _merge_session_parts(fragments, "slot")


def merge_into_sessions(
    fragments: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Merge each customer's fragments and stored sessions that are at most `gap_seconds` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "first_event_id"
    )
    previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "after_silence",
        micros_between(previous_end, "session_start") > gap_seconds * SECOND,
    )
    sessionized = flagged.withColumn(
        "session", F.count_if("after_silence").over(customer_window)
    )
    derived_columns = {
        "channel_count": F.size("channels"),
        "end_date": F.to_date("session_end"),
    }
    return _merge_session_parts(sessionized, "session").withColumns(derived_columns)


def _find_sessions_within_gap(
    contacts: DataFrame, gap: int, stored: DataFrame
) -> DataFrame:
    """Return stored sessions that may merge with their customer's contacts, based on per-hour contact time ranges."""
    time_column = "event_timestamp"
    overlap_conditions = (
        (F.col("session_end") >= F.timestamp_micros(F.lit(start - gap)))
        & (F.col("session_start") <= F.timestamp_micros(F.lit(end + gap)))
        for start, end in time_ranges(contacts, time_column)
    )
    hourly_groups = contacts.groupBy(
        F.col("customer_id").alias("contact"),
        window_start(time_column, 60).alias("hour"),
    )
    hourly_ranges = materialize(
        hourly_groups.agg(
            F.min(time_column).alias("since"), F.max(time_column).alias("until")
        )
    )
    distance = F.greatest(
        micros_between("session_end", "since"), micros_between("until", "session_start")
    )
    candidates = stored.filter(reduce(or_, overlap_conditions, F.lit(False)))
    return candidates.join(
        hourly_ranges,
        (F.col("customer_id") == F.col("contact")) & (distance <= gap),
        "left_semi",
    )


def run_sessions(context: JobContext, gap_seconds: int = GAP_SECONDS) -> Report:
    """Sessionize the contact stream. Late-arriving contacts can extend or merge previously written sessions."""
    gap = gap_seconds * SECOND

    def process_batch(batch: MicroBatch) -> None:
        event_date = F.to_date("event_timestamp").alias("event_date")
        contacts = deduplicate_by_id(
            filter_valid_rows(batch.rows, CHECKS), *CONTACT_COLUMNS, event_date
        )
        admitted = batch.take_in(
            JOURNAL,
            contacts,
            "event_timestamp",
            filter_invalid_rows(batch.rows, CHECKS),
        )
        if not admitted.days:
            return
        lookback_period = Period(first=min(admitted.days)).with_history(gap // DAY + 1)
        fragments = build_session_fragments(admitted.rows, gap_seconds)
        reopened = None
        if batch.batch_id:
            reopened = materialize(
                batch.state(
                    SESSIONS,
                    lookback_period,
                    partial(_find_sessions_within_gap, admitted.rows, gap),
                )
            )
            fragments = fragments.unionByName(reopened.select(*fragments.columns))
        batch.revise(
            SESSIONS,
            merge_into_sessions(fragments, gap_seconds),
            lookback_period,
            replacing=reopened,
        )

    return run_stream(
        context,
        JOB,
        context.source.stream("interaction_events").select(*CONTACT_COLUMNS),
        process_batch,
    )


def count_channel_switches(
    events: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count channel-to-channel transitions within sessions, grouped by the date of the earlier contact."""
    valid_events = filter_valid_rows(events, CHECKS)
    order_by = ["event_timestamp", "event_id"]
    contact = F.struct("event_timestamp", "channel")
    with_neighbors = transform_with_skew_split(
        valid_events.select(*CONTACT_COLUMNS),
        find_hot_keys(valid_events, "customer_id"),
        lambda deliveries, hot: with_lag_and_lead(
            deliveries.distinct(), hot, order_by, contact
        ),
    )
    micros_to_next = micros_between("event_timestamp", "following.event_timestamp")
    transitions = (
        with_neighbors.filter(micros_to_next <= gap_seconds * SECOND)
        .groupBy(
            F.to_date("event_timestamp").alias("process_date"),
            F.col("channel").alias("from_channel"),
            F.col("following.channel").alias("to_channel"),
        )
        .agg(
            F.count("*").alias("move_count"),
            (F.avg(micros_to_next) / SECOND).alias("avg_gap_seconds"),
        )
    )
    share = F.col("move_count") / F.sum("move_count").over(
        Window.partitionBy("process_date", "from_channel")
    )
    return transitions.select(
        *transitions.columns[:-1], share.alias("share"), "avg_gap_seconds"
    )


def detect_sequence_faults(events: DataFrame) -> DataFrame:
    """Count null, duplicate, missing and out-of-order sequence numbers per session ID, expecting 1..n in time order."""
    session_events = events.dropna(subset="session_id")
    sequence_rows = session_events.select(
        "event_id", "session_id", "sequence_number", "event_timestamp"
    )
    return transform_with_skew_split(
        sequence_rows,
        find_hot_keys(sequence_rows, "session_id"),
        _aggregate_sequence_faults,
    )


def _aggregate_sequence_faults(deliveries: DataFrame, hot: HotKeys) -> DataFrame:
    seq_num = F.col("sequence_number")
    event_count = F.sum("events")
    distinct_count = F.count(seq_num)
    max_seq_num = F.max(seq_num)
    null_count = zero_if_null(F.sum(F.when(seq_num.isNull(), F.col("events"))))
    sequence_stats = (
        deliveries.distinct()
        .groupBy("session_id", seq_num)
        .agg(
            F.count("*").alias("events"),
            F.min("event_timestamp").alias("earliest"),
            F.max("event_timestamp").alias("latest"),
        )
    )
    # Events sharing a sequence number are treated as time-ordered, so reversals only occur between adjacent numbers.
    with_neighbors = with_lag_and_lead(
        sequence_stats, hot, ["sequence_number"], F.col("earliest")
    )
    is_valid = (
        (distinct_count == event_count)
        & (F.min(seq_num) == 1)
        & (max_seq_num == event_count)
    )
    return with_neighbors.groupBy("session_id").agg(
        event_count.alias("event_count"),
        null_count.alias("null_numbers"),
        (event_count - null_count - distinct_count).alias("repeated_numbers"),
        (F.greatest(max_seq_num, F.lit(0)) - F.count_if(seq_num > 0)).alias(
            "missing_numbers"
        ),
        F.count_if(seq_num.isNotNull() & (F.col("following") < F.col("latest"))).alias(
            "time_reversals"
        ),
        is_valid.alias("is_valid"),
    )
