"""Test that final streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import json
import posixpath
import time
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.experience import sessions
from riskloom.fraud import (
    closed_windows,
    counters,
    distinct_estimates,
    late_data,
)
from riskloom.plans.context import JobContext
from riskloom.sinks.warehouse import Warehouse
from riskloom.streaming.batches import read_current_rows
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    utc_datetime,
    run_reference_sql,
    connect_duckdb,
    inject_failure_once,
    make_transaction,
    values,
)

STREAMED_TABLES = (
    "transaction_events",
    "pattern_insights",
    "interaction_events",
    "landed_feeds",
)


def run_batches_with_failure(
    context_of, monkeypatch, run_job, output_table, streamed_tables=STREAMED_TABLES
) -> JobContext:
    """Stream shuffled edge-case rows in uneven batches, failing the second batch after its write and retrying it."""
    tables = generate_edge_case_tables()
    context = context_of(
        **{name: rows for name, rows in tables.items() if name not in streamed_tables}
    )
    for batch_index, batch_slice in enumerate(
        [slice(0, -60), slice(-60, -6), slice(-6, None)]
    ):
        context_of(**{name: tables[name][batch_slice] for name in streamed_tables})
        if batch_index == 1:
            inject_failure_once(
                monkeypatch,
                Warehouse,
                "append",
                lambda _, table, df: table == output_table,
                after=True,
            )
            with pytest.raises(StreamingQueryException):
                run_job(context)
        run_job(context)
    return context


def test_late_transactions_are_routed_and_corrected_exactly_once(
    context_of, monkeypatch, awkward_folder
):
    context = run_batches_with_failure(
        context_of, monkeypatch, late_data.run_late_correction, late_data.WINDOWS
    )

    windows_df = read_current_rows(context.warehouse, late_data.WINDOWS)
    affected_df = windows_df.filter("late_count + dropped_count > 0").drop(
        "window_date", "batch_id"
    )
    assert_same_rows(
        affected_df, run_reference_sql(late_data.JOB.job_id, awkward_folder)
    )
    totals_df = (
        windows_df.filter("time_window_minutes = 5")
        .groupBy()
        .sum("on_time_count", "late_count", "dropped_count")
    )
    assert values(totals_df) == [
        tuple(
            context.warehouse.read(table).count()
            for table in late_data.TABLES_BY_ARRIVAL.values()
        )
    ]


def test_late_transactions_update_expired_counters(
    context_of, monkeypatch, awkward_folder
):
    context = run_batches_with_failure(
        context_of, monkeypatch, counters.run_expiring_counters, counters.EXPIRED
    )
    assert_same_rows(
        counters.read_all_counters(context.warehouse),
        run_reference_sql(counters.JOB.job_id, awkward_folder),
    )


def test_expired_counter_is_evicted_from_live_table(context_of, monkeypatch):
    transactions_within_24h = [
        make_transaction("a", "2024-01-01 10:00"),
        make_transaction("b", "2024-01-02 09:59"),
    ]
    context = context_of(transaction_events=transactions_within_24h)
    counters.run_expiring_counters(context)
    assert values(
        read_current_rows(context.warehouse, counters.LIVE),
        "customer_id",
        "transaction_count",
    ) == [("ann", 2)]

    context_of(
        transaction_events=[
            make_transaction("c", "2024-01-02 10:05", customer_id="bob")
        ]
    )
    inject_failure_once(monkeypatch, Warehouse, "publish", after=True)
    with pytest.raises(StreamingQueryException):
        counters.run_expiring_counters(context)
    counters.run_expiring_counters(context)
    assert values(
        read_current_rows(context.warehouse, counters.LIVE), "customer_id"
    ) == [("bob",)]
    assert values(
        context.warehouse.read(counters.EXPIRED), "customer_id", "total_amount"
    ) == [("ann", Decimal(20))]


def test_batch_writes_only_changed_counters(context_of):
    transactions = [
        make_transaction(str(i), "2024-01-01 10:00", customer_id=str(i))
        for i in range(50)
    ]
    counters.run_expiring_counters(context_of(transaction_events=transactions))
    context = context_of(
        transaction_events=[
            make_transaction("more", "2024-01-01 11:00", customer_id="7")
        ]
    )
    counters.run_expiring_counters(context)
    assert values(
        context.warehouse.read(counters.LIVE).filter("batch_id = 1"),
        "transaction_count",
    ) == [(2,)]
    assert counters.read_all_counters(context.warehouse).count() == 50


def test_distinct_estimates_stay_within_tolerance_across_batches(
    context_of, monkeypatch, sample_folder
):
    conn = connect_duckdb(sample_folder)
    rows = (
        conn.sql("FROM transaction_events ORDER BY hash(transaction_id)")
        .to_arrow_table()
        .to_pylist()
    )
    distinct_estimates.run_distinct_estimates(context_of(transaction_events=rows[:-3]))
    context = context_of(transaction_events=rows[-5:])
    inject_failure_once(monkeypatch, Warehouse, "_overwrite_partitions", after=True)
    with pytest.raises(StreamingQueryException):
        distinct_estimates.run_distinct_estimates(context)
    distinct_estimates.run_distinct_estimates(context)

    expected_rows = conn.sql(
        """SELECT channel, time_bucket(INTERVAL 2 HOUR, utc) - to_hours(2 * back), count(DISTINCT customer_id),
                  count(DISTINCT merchant_id), max(utc)
           FROM (SELECT *, timezone('UTC', transaction_timestamp) AS utc FROM transaction_events), range(12) r(back)
           GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    for actual, expected in zip(
        values(context.warehouse.read(distinct_estimates.ESTIMATES)),
        expected_rows,
        strict=True,
    ):
        assert (actual[:2], actual[4]) == (expected[:2], expected[4])
        for approx_count, exact_count in zip(actual[2:4], expected[2:4]):
            assert abs(approx_count - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_closed_windows_are_final_and_every_transaction_is_accounted_for(
    context_of, monkeypatch
):
    def run_batch(*rows: dict) -> dict:
        return closed_windows.run_closed_windows(
            context_of(transaction_events=list(rows))
        )

    late_event = make_transaction(
        "c",
        "2024-01-01 10:59:30",
        created_timestamp=utc_datetime("2024-01-01 11:04:30"),
    )
    assert (
        run_batch(
            make_transaction("a", "2024-01-01 10:10"),
            make_transaction("b", "2024-01-01 11:04"),
        )["records_processed"]
        == 0
    )
    inject_failure_once(
        monkeypatch,
        Warehouse,
        "append",
        lambda _, table, df: table == closed_windows.WINDOWS,
        after=True,
    )
    with pytest.raises(StreamingQueryException):
        run_batch(late_event, late_event, make_transaction("d", "2024-01-01 11:06"))
    assert run_batch()["closed_transactions"] == 2

    future_dated_event = make_transaction(
        "e", "2030-01-01", created_timestamp=utc_datetime("2024-01-01 11:07")
    )
    metrics = run_batch(
        future_dated_event, make_transaction("f", "2024-01-01 10:30"), late_event
    )
    assert (
        metrics["rejected AHEAD_OF_ARRIVAL"],
        metrics["rejected WINDOW_CLOSED"],
    ) == (1, 1)
    windows_df = closed_windows.read_all_windows(context_of().warehouse)
    windows = values(windows_df, "window_start", "transaction_count", "is_closed")
    assert windows == [
        (datetime(2024, 1, 1, 10), 2, True),
        (datetime(2024, 1, 1, 11), 2, False),
    ]

    assert (
        run_batch(make_transaction("arrived in the future", "2030-01-01"))[
            "records_processed"
        ]
        == 1
    )
    assert (
        run_batch(
            *(
                make_transaction(str(hour), f"2024-01-02 0{hour}:00")
                for hour in range(10)
            )
        )["records_processed"]
        == 10
    )


def test_late_interaction_merges_two_sessions(context_of):
    def make_interaction(event_id: int, offset_minutes: int, channel: str) -> dict:
        event_time = utc_datetime("2024-01-01 23:50") + timedelta(
            minutes=offset_minutes
        )
        return {
            "event_id": event_id,
            "customer_id": "ann",
            "event_timestamp": event_time,
            "channel": channel,
        }

    def read_sessions() -> list[tuple]:
        sessions_df = read_current_rows(context.warehouse, sessions.SESSIONS)
        return values(sessions_df, "event_count", "first_channel", "last_channel")

    context = context_of(
        interaction_events=[
            make_interaction(1, 0, "WEB"),
            make_interaction(3, 20, "PHONE"),
        ]
    )
    sessions.run_sessions(context, gap_seconds=600)
    assert read_sessions() == [(1, "PHONE", "PHONE"), (1, "WEB", "WEB")]
    sessions.run_sessions(
        context_of(interaction_events=[make_interaction(2, 10, "CHAT")]),
        gap_seconds=600,
    )
    assert read_sessions() == [(3, "WEB", "PHONE")]
