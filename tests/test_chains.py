"""Tests for the job ledger and the job chains that use it to check dependencies and resume after failures."""

from contextlib import suppress
from datetime import date

import pytest

from riskloom.compliance import chain as compliance_chain
from riskloom.compliance import kyc, sar
from riskloom.fraud import work_queue
from riskloom.plans.chain import (
    RUN_TIMES,
    DependencyNotMet,
    ChainStep,
    run_chain,
    run_step,
)
from riskloom.plans.defaults import AS_OF, RUN_TIME
from riskloom.plans.period import Period
from riskloom.sinks.warehouse import Warehouse
from tests.support import (
    SimulatedStop,
    assert_same_rows,
    run_reference_sql,
    inject_failure_once,
    make_transaction,
    values,
)


def january_period(start_day: int, end_day: int) -> Period:
    return Period(date(2024, 1, start_day), date(2024, 1, end_day))


def record_job_run(
    context, job_id: str, period: Period = Period(), fails: bool = False
) -> dict:
    with context.ledger.run(job_id, period) as report:
        if fails:
            raise SimulatedStop("out of luck")
        report["records_processed"] = 3
    return report


def test_run_status_transitions_from_running_to_completed_or_failed(context_of):
    context = context_of()
    with context.ledger.run("job") as report:
        assert values(context.ledger.runs(), "job_status") == [("RUNNING",)]
        assert context.ledger.completed_at("job") is None
        report["records_processed"] = 5
    with pytest.raises(SimulatedStop):
        record_job_run(context, "other", fails=True)
    assert values(
        context.ledger.runs(),
        "job_id",
        "job_status",
        "records_processed",
        "error_message",
    ) == [
        ("job", "COMPLETED", 5, None),
        ("other", "FAILED", None, "SimulatedStop: out of luck"),
    ]


def test_latest_run_determines_daily_status(spark, context_of):
    context = context_of()
    record_job_run(context, "job", january_period(1, 3))
    record_job_run(context, "job", january_period(4, 5))
    assert context.ledger.completed_at("job", january_period(2, 5))
    assert not context.ledger.completed_at("job", january_period(2, 6))

    with suppress(SimulatedStop):
        record_job_run(context, "job", january_period(2, 2), fails=True)
    assert not context.ledger.completed_at("job", january_period(1, 3))
    assert context.ledger.completed_at("job", january_period(3, 4))
    calendar_df = (
        january_period(1, 6)
        .calendar(spark, "process_date")
        .selectExpr("*", "'job' AS job_id")
    )
    statuses = [
        status for _, _, status in values(context.ledger.with_status(calendar_df))
    ]
    assert statuses == [
        "COMPLETED",
        "FAILED",
        "COMPLETED",
        "COMPLETED",
        "COMPLETED",
        None,
    ]


def test_step_requires_completed_dependencies(context_of):
    context = context_of()
    steps = [
        ChainStep("first", lambda: record_job_run(context, "first")),
        ChainStep("second", dict, needs=("first",)),
    ]
    with pytest.raises(DependencyNotMet):
        run_step(context, steps[1], steps)
    run_step(context, steps[0], steps)
    run_step(context, steps[1], steps)


def test_chain_resumes_from_failed_step_and_reports_run_times(context_of):
    context, failing_jobs = context_of(), {"b"}
    steps = [
        ChainStep(
            name,
            lambda name=name: record_job_run(context, name, fails=name in failing_jobs),
            deadline_hours=hours,
        )
        for name, hours in [("a", 1), ("b", 2.5), ("c", 1e-12)]
    ]
    with pytest.raises(SimulatedStop):
        run_chain(context, "chain", january_period(1, 1), steps)
    failing_jobs.clear()
    assert list(run_chain(context, "chain", january_period(1, 1), steps)) == ["b", "c"]
    run_times_df = context.warehouse.read(RUN_TIMES)
    assert values(run_times_df, "job_id", "deadline_missed") == [
        ("a", False),
        ("b", False),
        ("c", True),
    ]

    assert list(run_chain(context, "chain", january_period(1, 1), steps)) == [
        "a",
        "b",
        "c",
    ]

    failing_jobs.add("c")
    with pytest.raises(SimulatedStop):
        run_chain(context, "chain", january_period(1, 1), steps)
    failing_jobs.clear()
    assert list(run_chain(context, "chain", january_period(2, 2), steps)) == [
        "a",
        "b",
        "c",
    ]


def test_financial_crime_chain_matches_reference_after_resume(
    awkward_context, awkward_folder, monkeypatch
):
    context = awkward_context
    inject_failure_once(
        monkeypatch,
        Warehouse,
        "append",
        lambda _, table, df: table == kyc.ALERTS,
        after=True,
    )
    with pytest.raises(SimulatedStop):
        compliance_chain.run_financial_crime_chain(context, AS_OF)
    assert list(compliance_chain.run_financial_crime_chain(context, AS_OF)) == [
        kyc.JOB_ID,
        sar.JOB_ID,
    ]

    metrics_df = compliance_chain.build_financial_crime_metrics(context)
    assert_same_rows(
        metrics_df, run_reference_sql("financial_crime_chain_run", awkward_folder)
    )
    assert_same_rows(
        context.warehouse.read(kyc.ALERTS),
        run_reference_sql("kyc_alerts", awkward_folder),
    )
    assert_same_rows(
        context.warehouse.read(sar.PACKAGES),
        run_reference_sql("sar_packages", awkward_folder),
    )


def test_rows_within_grace_period_are_reclaimed(context_of):
    rows = [
        make_transaction("old", "2024-02-11 23:55:00"),
        make_transaction("young", "2024-02-11 23:55:00.000001"),
    ]
    context = context_of(transaction_events=rows)
    for claimed_count, marked_count in (2, 1), (1, 0):
        assert work_queue.run_queue_claim(context)["records_processed"] == claimed_count
        assert (
            work_queue.run_queue_mark(context, RUN_TIME)["records_processed"]
            == marked_count
        )
        flags = values(
            context.warehouse.read(work_queue.QUEUE), "transaction_id", "process_flag"
        )
        assert flags == [("old", "PROCESSED"), ("young", "PENDING")]
