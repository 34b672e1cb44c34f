"""Tests that daily jobs produce the same tables for full, incremental and repeated runs."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from riskloom.compliance import kyc, profiles, sanctions_list, screening, validation
from riskloom.experience import journeys, social
from riskloom.experience.journey_paths import LEGS
from riskloom.plans.context import JobContext
from riskloom.plans.defaults import AS_OF
from riskloom.plans.period import Period
from riskloom.security import access, authentication, threat_feed, threats
from riskloom.sources.tables import SchemaMismatch
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    utc_datetime,
    run_reference_sql,
    make_transaction,
    values,
    write_tables,
)

ONE_DAY = Period.of_day(date(2024, 1, 15))
INCREMENTAL_PERIODS = [
    Period(last=date(2024, 1, 14)),
    ONE_DAY,
    Period(first=date(2024, 1, 15)),
]


def assert_tables_match_sql(context: JobContext, queries_by_table: dict) -> None:
    for table, query_name in queries_by_table.items():
        expected = run_reference_sql(query_name, context.source.path)
        assert_same_rows(
            context.warehouse.read(table).select(*expected.schema.names), expected
        )


def test_history_is_read_from_source_once_then_from_summaries(
    spark, context_of, tmp_path
):
    def make_access_grant(day: int, level: int) -> dict:
        access_event = {
            "activity_type": "ACCESS",
            "user_id": "ann",
            "resource_id": "r",
            "access_granted": True,
        }
        return {
            **access_event,
            "activity_id": day,
            "event_timestamp": utc_datetime(f"2024-01-{day}"),
            "privilege_level": level,
        }

    first_context = context_of(
        user_activities=[make_access_grant(10, 5), make_access_grant(15, 3)]
    )
    access.run_access_patterns(first_context, ONE_DAY)
    input_without_history = write_tables(
        tmp_path / "later",
        user_activities=[make_access_grant(16, 4), make_access_grant(17, 6)],
    )
    later_context = JobContext(
        spark, input_without_history, first_context.warehouse.path
    )
    access.run_access_patterns(later_context, Period(first=date(2024, 1, 16)))
    flags = values(
        later_context.warehouse.read(access.PATTERNS),
        "process_date",
        "privilege_escalation_flag",
    )
    assert [(day.day, flag) for day, flag in flags] == [
        (15, False),
        (16, False),
        (17, True),
    ]


def test_incremental_journeys_read_only_active_session_partitions_and_stored_totals(
    spark, context_of
):
    def make_step(day: int, session_id: str) -> dict:
        touchpoint = {
            "customer_id": "ann",
            "touchpoint_id": "t",
            "touchpoint_type": "FORM",
            "outcome": "GOAL",
        }
        return {
            **touchpoint,
            "event_id": day,
            "session_id": session_id,
            "event_timestamp": utc_datetime(f"2024-01-{day}"),
        }

    context = context_of(
        interaction_events=[
            make_step(10, "old"),
            make_step(12, "long"),
            make_step(15, "long"),
            make_step(16, "new"),
        ]
    )
    journeys.run_journey_mapping(context, Period(last=date(2024, 1, 14)))
    (old_legs_file,) = Path(context.warehouse.location(LEGS)).glob(
        "process_date=2024-01-10/*.parquet"
    )
    # Deliberately corrupt the old partition so that reading it fails the test.
    old_legs_file.write_text("reading these journeys again would fail")

    period = Period(date(2024, 1, 15), date(2024, 1, 16))
    assert values(journeys.read_active_session_events(context, period), "event_id") == [
        (12,),
        (15,),
        (16,),
    ]
    journeys.run_journey_mapping(context, period)
    journeys.run_top_paths(context, period, path_window_days=5)
    assert values(
        context.warehouse.read(journeys.ANALYSIS, period), "success_probability"
    ) == [(0.75,)]
    assert values(context.warehouse.read(journeys.SEGMENTS), "journey_count") == [(3,)]
    assert values(context.warehouse.read(journeys.PATHS), "path") == [
        ("FORM",),
        ("FORM > FORM",),
    ]


def test_day_without_input_completes_with_no_rows(awkward_context):
    report = authentication.run_auth_analytics(
        awkward_context, Period.of_day(date(2024, 1, 2))
    )
    assert report == {"records_processed": 0, "validation_pass_rate": None}
    assert values(awkward_context.ledger.runs(), "job_status", "records_processed") == [
        ("COMPLETED", 0)
    ]


def test_invalid_rows_are_quarantined_with_all_columns_and_errors(spark, context_of):
    login = {
        "activity_type": "LOGIN",
        "event_timestamp": utc_datetime("2024-01-15 08:00"),
        "location": "here",
    }
    rows = [
        {**login, "activity_id": 1, "user_id": "ann"},
        {**login, "activity_id": 2, "risk_score": 101.0},
    ]
    context = context_of(user_activities=rows)
    for _ in range(2):
        assert (
            authentication.run_auth_analytics(context, ONE_DAY)["validation_pass_rate"]
            == 0.5
        )
    quarantine_df = spark.read.parquet(
        f"{context.warehouse.path}/quarantine/{authentication.JOB_ID}"
    )
    expected_errors = ("NOT_NULL:user_id", "RANGE:risk_score")
    assert values(quarantine_df, "activity_id", "location", "dq_errors") == [
        (2, "here", expected_errors)
    ]


@pytest.mark.parametrize("spoiled", [False, True], ids=["missing", "unreadable"])
def test_jobs_tolerate_missing_or_corrupt_feeds(
    spark, awkward_folder, tmp_path, spoiled
):
    for table_path in Path(awkward_folder).iterdir():
        if table_path.stem != "landed_feeds":
            (tmp_path / table_path.name).symlink_to(table_path)
    if spoiled:
        # Deliberately write a corrupt Parquet file.
        (tmp_path / "landed_feeds.parquet").write_text(
            "not a table, but long enough to be taken for one"
        )
    context = JobContext.temporary(spark, str(tmp_path))

    assert threats.run_threat_intelligence(context)["records_processed"] > 0
    file_metrics = {"unreadable_files": int(spoiled)}
    assert sanctions_list.run_list_merge(context) == {
        "records_processed": 8,
        "inserted": 0,
        "updated": 0,
        **file_metrics,
    }
    assert social.run_social_ingest(context) == {"records_processed": 0, **file_metrics}


def test_incremental_feed_ingestion_catches_up_after_gap(context_of, awkward_folder):
    tables = generate_edge_case_tables()
    context, pending = (
        context_of(sanctions_lists=tables["sanctions_lists"]),
        tables["landed_feeds"],
    )
    for day in date(2024, 1, 7), date(2024, 1, 8), date(2024, 1, 9), date(2024, 2, 20):
        context_of(
            landed_feeds=[
                payload for payload in pending if payload["received_at"].date() <= day
            ]
        )
        pending = [
            payload for payload in pending if payload["received_at"].date() > day
        ]
        for run_job in (
            sanctions_list.run_list_merge,
            threat_feed.run_threat_feed_ingest,
            social.run_social_ingest,
        ):
            run_job(context, Period.of_day(day))
    assert_tables_match_sql(
        context,
        {
            threat_feed.INDICATORS: "threat_feed_ingest",
            social.MENTIONS: "social_mentions_ingest",
        },
    )
    expected = run_reference_sql("sanctions_list_merge", awkward_folder).drop_columns(
        "merge_action"
    )
    assert_same_rows(context.warehouse.read(sanctions_list.SANCTIONS_LIST), expected)


def test_screening_and_verification_are_idempotent_and_outputs_reconcile(
    awkward_context,
):
    context = awkward_context
    read = awkward_context.warehouse.read
    for _ in range(2):
        screening.run_sanctions_screening(context, AS_OF)
        kyc.run_kyc_verification(context, AS_OF)

    queries_by_table = {
        screening.ALERTS: "sanctions_alerts",
        screening.DASHBOARD: "sanctions_dashboard",
        kyc.ALERTS: "kyc_alerts",
        kyc.NOTIFICATIONS: "kyc_overdue_notifications",
        kyc.DASHBOARD: "kyc_dashboard",
    }
    assert_tables_match_sql(context, queries_by_table)
    expected_sanctions = run_reference_sql("sanctions_list_merge", context.source.path)
    assert_same_rows(
        read(sanctions_list.SANCTIONS_LIST),
        expected_sanctions.drop_columns("merge_action"),
    )
    matched_df = read(screening.MATCHED_CUSTOMERS)
    cleared_df = read(screening.CLEARED_CUSTOMERS)
    assert_same_rows(matched_df.union(cleared_df), read(screening.SCREENING))
    assert_same_rows(read(kyc.FLAGGED).union(read(kyc.VERIFIED)), read(kyc.STATUS))

    updated_columns = ["sanction_status", "risk_rating", "last_kyc_update"]
    expected_profiles = run_reference_sql(
        "customer_profile_risk_update", context.source.path
    ).select(["customer_id", *updated_columns])
    profiles_df = read(profiles.PROFILES)
    assert_same_rows(
        profiles_df.select(*expected_profiles.schema.names), expected_profiles
    )
    assert_same_rows(
        profiles_df.drop(*updated_columns),
        context.source.read("customer_profiles").drop(*updated_columns),
    )


@pytest.mark.parametrize(("days_ago", "status"), [(30, "HIGH_RISK"), (31, "LOW_RISK")])
def test_sanction_status_uses_max_score_in_last_30_days(
    spark, context_of, days_ago, status
):
    warehouse = context_of().warehouse
    rows = [
        {
            "customer_id": "ann",
            "process_date": AS_OF - timedelta(days_ago),
            "highest_match_score": 97,
        },
        {"customer_id": "ann", "process_date": AS_OF, "highest_match_score": 0},
    ]
    warehouse.append(
        screening.SCREENING, spark.createDataFrame(rows, screening.SCREENING.schema)
    )
    assert values(screening.build_status_updates(warehouse, AS_OF)) == [("ann", status)]


def test_matched_and_cleared_transactions_reconcile_with_screened_count(
    awkward_context,
):
    report = screening.run_party_screening(awkward_context)
    with_counterparty_df = awkward_context.source.read("transaction_events").dropna(
        subset="counterparty_name"
    )
    assert report["matched"] > 0 and report["cleared"] > 0
    assert (
        report["records_processed"]
        == with_counterparty_df.select("transaction_id").distinct().count()
    )


def test_validation_counts_failures_per_check(awkward_context):
    report = validation.run_validation(awkward_context)
    errors = run_reference_sql("transaction_validation", awkward_context.source.path)[
        "dq_errors"
    ].to_pylist()
    for error_code in "AMOUNT_RANGE", "CURRENCY", "NULL_CUSTOMER":
        assert (
            report[error_code]
            == sum(error_code in row_errors for row_errors in errors)
            > 0
        )


@pytest.mark.parametrize("period", [Period(), ONE_DAY], ids=["all days", "one day"])
def test_rows_with_null_timestamps_are_quarantined(spark, context_of, period):
    context = context_of(
        transaction_events=[
            make_transaction(
                "t", "2024-01-15", transaction_timestamp=None, channel=None
            )
        ],
        user_activities=[
            {"activity_id": 1, "activity_type": "LOGIN", "user_id": "ann"}
        ],
    )
    report = validation.run_validation(context, period)
    assert (
        report["quarantined"],
        report["NOT_NULL:transaction_timestamp"],
        report["NOT_NULL:channel"],
    ) == (1, 1, 1)
    assert authentication.run_auth_analytics(context, period)["records_processed"] == 0
    assert (
        spark.read.parquet(
            f"{context.warehouse.path}/quarantine/{authentication.JOB_ID}"
        ).count()
        == 1
    )


def test_validation_raises_on_schema_mismatch(awkward_context, spark, tmp_path):
    transactions_df = awkward_context.source.read("transaction_events")
    wrong_type_df = transactions_df.withColumn(
        "transaction_amount", transactions_df.transaction_amount.cast("double")
    )
    wrong_type_df.drop("currency").write.parquet(
        str(tmp_path / "input" / "transaction_events.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="transaction_amount is double.*currency is missing"
    ):
        validation.run_validation(JobContext.temporary(spark, str(tmp_path / "input")))
