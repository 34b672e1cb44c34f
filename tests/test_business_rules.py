"""Boundary tests for the business rules, with hand-computed expected results. All customers are fictional."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from riskloom.compliance import aml, kyc, sar
from riskloom.compliance import queries as compliance
from riskloom.experience import feedback, journeys, sentiment
from riskloom.experience import queries as experience
from riskloom.fraud import prediction_monitor
from riskloom.monitoring import queries as monitoring
from riskloom.plans.defaults import AS_OF
from riskloom.sinks.warehouse import Table
from tests.support import utc_datetime, to_records, make_transaction, values

PROCESS_DATE = date(2024, 1, 10)
LOOKUPS = [
    {"kind": "CURRENCY", "code": "AUD"},
    {"kind": "RISK_COUNTRY", "code": "XX"},
    {"kind": "WORD", "code": "good", "polarity": 1},
    {"kind": "WORD", "code": "bad", "polarity": -1},
    {"kind": "NEGATOR", "code": "not"},
]


@pytest.fixture
def result(spark, context_of):
    """Return a helper that appends rows to the input tables and runs a query. Rows accumulate across calls."""
    context_of(reference_data=LOOKUPS)
    return lambda query, **tables: query(spark, context_of(**tables).source.path)


@pytest.fixture
def stored(spark):
    """Return a helper that builds an output table's DataFrame from partial rows and constants for other columns."""

    def build_df(
        table: Table, columns: str, rows: list[tuple], **constants
    ) -> DataFrame:
        return spark.createDataFrame(
            [constants | dict(zip(columns.split(), row)) for row in rows], table.schema
        )

    return build_df


def collect_by_key(rows: DataFrame, *columns: str) -> dict:
    return {
        key: rest[0] if len(rest) == 1 else tuple(rest)
        for key, *rest in values(rows, *columns)
    }


def make_payments(customer: str, *rows: tuple) -> list[dict]:
    """Build a customer's January 2024 transactions from (day and time, amount, optional column overrides) tuples."""
    return [
        make_transaction(
            f"{customer} {i}",
            f"2024-01-{time}",
            amount,
            customer_id=customer,
            **dict(*overrides),
        )
        for i, (time, amount, *overrides) in enumerate(rows)
    ]


def make_interaction(
    event_id: int, customer: str, message: str | None, **columns
) -> dict:
    touchpoint_fields = {
        "session_id": "s",
        "sequence_number": event_id,
        "touchpoint_id": "t",
        "touchpoint_type": f"step {event_id}",
    }
    event_fields = {
        "event_id": event_id,
        "customer_id": customer,
        "message_content": message,
    }
    return {
        **touchpoint_fields,
        **event_fields,
        "event_timestamp": utc_datetime("2024-01-10 10:00"),
        **columns,
    }


def test_structuring_requires_three_near_threshold_amounts_in_under_72_hours(result):
    rows = [
        *make_payments(
            "within", ("01 00:00:01", "5000"), ("02", "9999.99"), ("04", "6000")
        ),
        *make_payments("too slow", ("01", "5000"), ("02", "5000"), ("04", "5000")),
        *make_payments(
            "out of range",
            ("01", "4999.99"),
            ("01", "10000"),
            ("02", "5000"),
            ("02", "5000"),
        ),
    ]
    structuring_df = result(
        compliance.aml_structuring, transaction_events=rows + rows[-1:]
    )
    assert collect_by_key(
        structuring_df, "transaction_id", "window_count", "window_amount"
    ) == {"within 2": (3, Decimal("20999.99"))}


def test_aml_patterns_trigger_at_thresholds(result):
    def make_transfer_fields(direction: str, counterparty: object = None) -> dict:
        return {
            "transaction_type": f"TRANSFER_{direction}",
            "counterparty_id": counterparty and str(counterparty),
        }

    rows = [
        *make_payments(
            "five",
            *(
                ("01", "1", make_transfer_fields("IN", counterparty))
                for counterparty in (1, 2, 3, 4, 5)
            ),
        ),
        *make_payments(
            "four",
            *(
                ("01", "1", make_transfer_fields("OUT", counterparty))
                for counterparty in (1, 2, 3, 4, 4, None)
            ),
        ),
        *make_payments(
            "rapid",
            ("01", "1000", make_transfer_fields("IN")),
            ("02", "1001", make_transfer_fields("OUT")),
            ("02", "999.99", make_transfer_fields("OUT")),
        ),
        *make_payments(
            "slow",
            ("01", "1001", make_transfer_fields("IN")),
            ("02 00:00:01", "1001", make_transfer_fields("OUT")),
            ("03", "0"),
        ),
    ]
    patterns_df = result(compliance.aml_transaction_patterns, transaction_events=rows)
    expected_fan_in = {f"five {i}": "FAN_IN" for i in range(5)}
    expected = {
        **expected_fan_in,
        "rapid 0": "ROUND_AMOUNT",
        "rapid 1": "RAPID_MOVEMENT",
    }
    assert (
        collect_by_key(patterns_df, "transaction_id", "transaction_pattern") == expected
    )


def test_aml_alerts_assign_severity_and_support_custom_rules(result, context_of):
    rows = [
        *make_payments("at", ("01", "10000")),
        *make_payments("under", ("01", "9999.99")),
        *make_payments("abroad", ("01", "2000", {"location_country": "XX"})),
    ]
    alerts_df = result(compliance.aml_monitoring_daily, transaction_events=rows)
    assert values(
        alerts_df,
        "customer_id",
        "alert_type",
        "alert_severity",
        "regulatory_reportable",
    ) == [
        ("abroad", "PATTERN", "HIGH", True),
        ("at", "PATTERN", "MEDIUM", False),
        ("at", "THRESHOLD", "MEDIUM", True),
    ]
    custom_limits = aml.AmlLimits(
        extra_patterns={"CENTS": "transaction_amount % 1 > 0"},
        disabled_rules=["THRESHOLD", "ROUND_AMOUNT"],
    )
    custom_alerts_df = aml.read_alerts(context_of().source, limits=custom_limits)
    assert values(custom_alerts_df, "customer_id", "transaction_pattern") == [
        ("under", "CENTS")
    ]


def test_kyc_status_risk_rating_and_alert_thresholds(result):
    def make_customer(
        customer_id: str,
        identity_score: int,
        passed_checks: int = 3,
        pep_status: str = "CLEAR",
    ) -> dict:
        verification_flags = dict.fromkeys(
            ["address_verified", "income_verified", "source_of_funds_verified"][
                :passed_checks
            ],
            True,
        )
        return {
            "customer_id": customer_id,
            "identity_score": identity_score,
            "pep_check_status": pep_status,
            **verification_flags,
        }

    customers = [
        make_customer("low", 41),
        make_customer("medium", 40),
        make_customer("almost", 21),
        make_customer("exposed", 40, 3, "HIT"),
    ]
    customers += [
        make_customer("half", 90, 1),
        make_customer("quarter", 0, 0, "HIT"),
        make_customer("expiring", 0),
    ]
    passport = {
        "document_type": "PASSPORT",
        "verification_status": "VERIFIED",
        "expiry_date": date(2024, 3, 14),
    }
    documents = [
        {**passport, **customer, "document_id": i}
        for i, customer in enumerate(customers)
    ]
    documents[-1]["expiry_date"] = date(2024, 3, 13)

    status_df = result(
        compliance.kyc_verification_daily,
        customer_profiles=customers,
        customer_documents=documents,
    )
    ratings_df = kyc.build_rating_updates(status_df)
    alerts_df = kyc.build_review_alerts(status_df)
    joined_df = status_df.join(ratings_df, "customer_id").join(
        alerts_df, "customer_id", "left"
    )
    columns = (
        "kyc_status",
        "verification_level",
        "risk_assessment_score",
        "risk_rating",
        "alert_type",
    )
    assert collect_by_key(joined_df, "customer_id", *columns) == {
        "low": ("COMPLETE", "ENHANCED", 59, "LOW", None),
        "medium": ("COMPLETE", "ENHANCED", 60, "MEDIUM", None),
        "almost": ("COMPLETE", "ENHANCED", 79, "MEDIUM", None),
        "exposed": ("COMPLETE", "ENHANCED", 80, "HIGH", "HIGH_RISK_KYC"),
        "half": ("PARTIAL", "STANDARD", 10, "PENDING", "DOCUMENT_PENDING"),
        "quarter": ("INCOMPLETE", "BASIC", 100, "HIGH", "INCOMPLETE_KYC"),
        "expiring": ("COMPLETE", "ENHANCED", 100, "HIGH", "KYC_REFRESH_REQUIRED"),
    }
    assert values(result(compliance.kyc_dashboard)) == [
        (AS_OF, 7, 5, 2, 0, 3, Decimal("71.43"))
    ]


def test_documents_are_due_from_30_days_before_expiry(result):
    scenarios = [
        ("VERIFIED", -1),
        ("VERIFIED", 0),
        ("VERIFIED", 30),
        ("VERIFIED", 31),
        ("PENDING", 99),
        ("EXPIRED", 98),
    ]
    documents = [
        {
            "document_id": days,
            "verification_status": status,
            "expiry_date": AS_OF + timedelta(days),
        }
        for status, days in scenarios
    ]
    due_df = result(compliance.kyc_documents_due, customer_documents=documents)
    expected = {
        -1: "EXPIRED",
        0: "EXPIRING",
        30: "EXPIRING",
        99: "PENDING",
        98: "EXPIRED",
    }
    assert collect_by_key(due_df, "days_left", "due_reason") == expected


def test_sanctions_alerts_trigger_at_85_and_weak_foreign_matches_are_auto_cleared(
    result,
):
    sanctioned_name = "ABCDEFGHIJKLMNOPQRST"
    customers = [
        {
            "customer_id": f"{edits} {country}",
            "customer_name": "Z" * edits + sanctioned_name[edits:],
            "home_country": country,
        }
        for edits in (2, 3, 4)
        for country in ("AU", "NZ")
    ]
    sanctions_entries = [
        {
            "list_id": 1,
            "entity_name": sanctioned_name,
            "list_source": "UN",
            "jurisdiction": "AU",
        }
    ]
    alerts_df = result(
        compliance.sanctions_alerts,
        customer_profiles=customers,
        sanctions_lists=sanctions_entries,
    )
    assert collect_by_key(alerts_df, "customer_id", "match_score") == {
        "2 AU": 90,
        "2 NZ": 90,
        "3 AU": 85,
    }
    assert values(result(compliance.sanctions_dashboard)) == [
        (AS_OF, 6, 3, 3, 1, Decimal(100), None, 0)
    ]


def test_sar_priorities_and_readiness(context_of, stored):
    def make_case(
        days_left: int, status: str, priority: str, escalation_level: int
    ) -> dict:
        flags = [
            {
                "investigation_status": "UNDER_REVIEW",
                "escalation_level": escalation_level,
            }
        ]
        details = {
            "customer_id": "ann",
            "case_status": status,
            "priority_level": priority,
            "flags": flags,
        }
        return {
            "case_id": days_left,
            "created_date": AS_OF + timedelta(days_left - 60),
            **details,
        }

    rows = [
        make_case(7, "ESCALATED", "HIGH", 3),
        make_case(8, "OPEN", "HIGH", 3),
        make_case(21, "ESCALATED", "HIGH", 2),
    ]
    rows += [
        make_case(22, "UNDER_REVIEW", "MEDIUM", 5),
        make_case(-1, "UNDER_REVIEW", "LOW", 1),
        make_case(0, "CLOSED", "HIGH", 5),
    ]
    reportable_alerts = [("ann", AS_OF - timedelta(61), True)]
    alerts_df = stored(
        aml.ALERTS, "customer_id process_date regulatory_reportable", reportable_alerts
    )
    cases_df = context_of(case_management=rows).source.read("case_management")
    candidates_df = sar.build_sar_candidates(
        cases_df, alerts_df, stored(kyc.STATUS, "", []), AS_OF
    )
    assert collect_by_key(
        candidates_df, "case_id", "filing_priority", "sar_threshold_met", "sar_status"
    ) == {
        -1: ("URGENT", True, "READY"),
        7: ("URGENT", True, "READY"),
        8: ("HIGH", True, "DRAFT"),
        21: ("HIGH", False, "DRAFT"),
        22: ("NORMAL", False, "DRAFT"),
    }


def test_journey_alert_type_and_severity_thresholds(stored):
    # The mean duration is 100 seconds.
    rows = [
        ("likely", "ABANDONED", 0.8, 4, 0),
        ("unlikely", "ABANDONED", 0.79, 0, 200),
        ("hard", "COMPLETED", 0.9, 4, 0),
        ("long", "COMPLETED", 0.9, 3, 201),
        ("unpromising", "COMPLETED", 0.6, 0, 0),
        ("fine", "COMPLETED", 0.61, 2, 199),
    ]
    columns = "session_id completion_status success_probability friction_count journey_duration"
    alerts_df = journeys.build_optimization_alerts(
        stored(
            journeys.ANALYSIS,
            columns,
            rows,
            process_date=PROCESS_DATE,
            journey_type="A",
        )
    )
    assert collect_by_key(alerts_df, "session_id", "alert_type", "severity") == {
        "likely": ("HIGH_PROBABILITY_ABANDONMENT", "HIGH"),
        "unlikely": ("OPTIMIZATION_OPPORTUNITY", "MEDIUM"),
        "hard": ("EXCESSIVE_FRICTION", "HIGH"),
        "long": ("PROLONGED_JOURNEY", "MEDIUM"),
        "unpromising": ("OPTIMIZATION_OPPORTUNITY", "MEDIUM"),
    }


def test_feedback_alert_type_and_severity_thresholds(stored):
    expected = {
        "-20 9 99": ("POOR_NPS", "HIGH"),
        "-19.99 4 99": ("LOW_SATISFACTION", "HIGH"),
        "50 5 10": ("LOW_SATISFACTION", "MEDIUM"),
        "50 6 10": ("LOW_RESPONSE_RATE", "MEDIUM"),
        "0 9 11": ("NEGATIVE_TREND", "MEDIUM"),
        "10 9 99": ("NEGATIVE_TREND", "LOW"),
        "50 7 99": ("NEGATIVE_TREND", "LOW"),
        "50 9 20": ("NEGATIVE_TREND", "LOW"),
    }
    rows = [
        (name, *map(Decimal, name.split()[:2]), int(name.split()[2]))
        for name in (*expected, "10.01 7.01 21")
    ]
    summary_df = stored(
        feedback.SUMMARY,
        "survey_type nps_score avg_satisfaction_score response_count",
        rows,
    )
    assert (
        collect_by_key(
            feedback.build_score_alerts(summary_df),
            "survey_type",
            "alert_type",
            "severity",
        )
        == expected
    )


def test_nps_trend_compares_against_previous_seven_days(result):
    ratings = [(1, 9), (1, 8), (1, 7), (8, 6), (8, 10), (9, 7), (9, None), (17, 1)]
    base_response = {"customer_id": "ann", "survey_id": "s"}
    rows = [
        {
            **base_response,
            "response_id": i,
            "submission_date": utc_datetime(f"2024-01-{day:02}"),
            "response_value": value,
        }
        for i, (day, value) in enumerate(ratings)
    ]
    assert [
        row[2:]
        for row in values(
            result(experience.feedback_nps_trend, feedback_responses=rows)
        )
    ] == [
        (3, Decimal("33.33"), None, "STABLE"),
        (2, 0, Decimal("33.33"), "DECLINING"),
        (1, 0, 0, "STABLE"),
        (1, -100, None, "STABLE"),
    ]


def test_sentiment_risk_level_and_alert_thresholds(result):
    polarity_counts = {
        "-0.7": (3, 17),
        "-0.6": (1, 4),
        "-0.5": (1, 3),
        "-0.4": (3, 7),
        "-0.3": (7, 13),
    }
    polarity_counts |= {"-0.2": (2, 3), "1": (1, 0)}
    rows = [
        make_interaction(n, name, "not bad " * positives + "BAD " * negatives)
        for n, (name, (positives, negatives)) in enumerate(polarity_counts.items())
    ]
    analysis_df = result(experience.sentiment_analysis_daily, interaction_events=rows)
    joined_df = sentiment.customer_profiles(analysis_df).join(
        sentiment.build_negative_alerts(analysis_df), "customer_id", "left"
    )
    assert collect_by_key(
        joined_df,
        "customer_id",
        "risk_level",
        "alert_type",
        "severity",
        "recommended_action",
    ) == {
        "-0.7": ("HIGH", "EXTREMELY_NEGATIVE", "CRITICAL", "IMMEDIATE_ESCALATION"),
        "-0.6": ("HIGH", "HIGHLY_NEGATIVE", "HIGH", "PROACTIVE_OUTREACH"),
        "-0.5": ("HIGH", "HIGHLY_NEGATIVE", "HIGH", "PROACTIVE_OUTREACH"),
        "-0.4": ("MEDIUM", "HIGHLY_NEGATIVE", "HIGH", "PROACTIVE_OUTREACH"),
        "-0.3": ("MEDIUM", "ATTENTION_REQUIRED", "HIGH", "MONITOR_CLOSELY"),
        "-0.2": ("MEDIUM", None, None, None),
        "1": ("LOW", None, None, None),
    }
    expected_metrics = Decimal("-0.243"), Decimal("85.71"), Decimal("14.29")
    assert values(result(experience.sentiment_dashboard)) == [
        (PROCESS_DATE, 7, 0, 7, 5, *expected_metrics)
    ]


def test_drop_stage_marks_first_transition_to_negative_sentiment(result):
    texts = ["bad", "plain", None, "good " * 7 + "bad " * 13, "good", "bad"]
    rows = [make_interaction(i, "ann", text) for i, text in enumerate(texts)]
    rows += [
        make_interaction(7, "bob", "good", effort_score=9),
        make_interaction(8, "bob", "bad"),
    ]
    rows += [make_interaction(9, "cy", None, outcome="GOAL")]
    sentiment_df = result(
        experience.journey_sentiment_daily, interaction_events=rows[::-1] + rows
    )
    assert collect_by_key(
        sentiment_df,
        "customer_id",
        "completion_status",
        "message_count",
        "sentiment_score",
        "drop_stage",
    ) == {
        "ann": ("ABANDONED", 5, -7 / 23, "step 3"),
        "bob": ("ABANDONED", 1, -1.0, None),
        "cy": ("COMPLETED", 0, None, None),
    }


def test_date_quality_accepts_dates_from_2000_through_report_date(result):
    dates = [date(1999, 12, 31), date(2000, 1, 1), AS_OF, AS_OF + timedelta(1), None]
    cases = [
        {"case_id": n, "created_date": created_date, "last_activity_date": AS_OF}
        for n, created_date in enumerate(dates)
    ]
    report_df = result(monitoring.date_quality_report, case_management=cases).filter(
        "table_name = 'case_management'"
    )
    assert collect_by_key(report_df, "column_name", "passed", "failed") == {
        "created_date": (3, 2),
        "last_activity_date": (4, 1),
    }


# PSI when all of a period's predictions fall in one bin, against a uniform 10-bin baseline: 0.9 * ln(10) + 9 * 0.0999 * ln(1000)
ONE_BIN_PSI = 8.2830893


def test_daily_quality_evaluates_predictions_against_labels_and_baseline(spark):
    schema = "prediction_date date, fraud_probability double, label boolean"
    baseline_df = spark.createDataFrame(
        [(PROCESS_DATE, decile / 10, decile in (8, 9)) for decile in range(1, 11)],
        schema,
    )
    current_df = spark.createDataFrame([(AS_OF, 0.95, i > 0) for i in range(6)], schema)

    baseline_row, drifted_row = values(
        prediction_monitor.compute_daily_quality(
            baseline_df.union(current_df), baseline_df
        )
    )
    assert baseline_row == (
        PROCESS_DATE,
        10,
        2,
        2,
        1,
        0.9,
        False,
        (1,) * 10,
        (0,) * 7 + (1, 1, 0),
        0.0,
        False,
    )
    assert drifted_row[1:] == (
        6,
        5,
        5,
        1,
        5 / 6,
        True,
        (0,) * 9 + (6,),
        (0,) * 9 + (5,),
        pytest.approx(ONE_BIN_PSI),
        True,
    )
    (no_baseline_row,) = to_records(
        prediction_monitor.compute_daily_quality(current_df, baseline_df.limit(0))
    )
    assert [
        no_baseline_row[name]
        for name in ("bin_counts", "fraud_bin_counts", "psi", "is_drifted")
    ] == [None] * 3 + [False]


def test_threshold_report_requires_single_valid_transaction_of_at_least_10000(result):
    rows = [
        *make_payments("at the limit", ("10", "10000"), ("10", "9000")),
        *make_payments("only in sum", ("10", "9999.99"), ("10", "9999.99")),
        *make_payments(
            "invalid", ("10", "20000", {"currency": "aud"}), ("10", "999999999.01")
        ),
    ]
    assert values(
        result(compliance.aml_threshold_reports, transaction_events=rows)
    ) == [
        (
            PROCESS_DATE,
            "at the limit",
            "TTR",
            Decimal("10000"),
            date(2024, 1, 11),
            date(2024, 1, 21),
            "PENDING",
        )
    ]


def test_false_positive_rate_uses_30_day_lookback(result):
    flags = [
        {"flag_date": PROCESS_DATE, "investigation_status": status}
        for status in ["FALSE_POSITIVE"] * 2 + ["CONFIRMED"]
    ]
    cases = [
        {
            "case_id": 1,
            "case_type": "AML",
            "flags": [*flags, None, {"investigation_status": "FALSE_POSITIVE"}],
        },
        {"case_id": 2, "case_type": "aml", "flags": flags},
    ]
    rates_df = result(compliance.false_positive_rates, case_management=cases)
    rates_by_date = collect_by_key(
        rates_df.dropna(),
        "metric_date",
        "case_type",
        "flag_count",
        "false_positives",
        "false_positive_rate",
    )
    assert rates_by_date == {
        PROCESS_DATE + timedelta(days): ("AML", 3, 2, Decimal("66.67"))
        for days in range(31)
    }
    assert rates_df.count() == 2 * 43


def test_backlog_counts_items_from_their_due_date(result):
    flags = [
        {"investigation_status": "UNDER_REVIEW", "escalation_level": level}
        for level in (2, 3, 3, None)
    ]
    columns = "case_id", "case_status", "priority_level", "created_date", "flags"
    cases = [
        (1, "UNDER_REVIEW", "HIGH", date(2023, 12, 29), None),
        (2, "UNDER_REVIEW", "LOW", date(2023, 12, 30), None),
        (3, "CLOSED", "HIGH", date(2023, 1, 1), flags),
        (4, None, "HIGH", date(2023, 1, 1), []),
    ]
    backlog_df = result(
        compliance.compliance_backlog,
        customer_documents=[
            {"document_id": day, "expiry_date": date(2024, 3, day)} for day in (13, 14)
        ],
        customer_profiles=[
            {"customer_id": f"c{day}", "last_kyc_update": date(2024, 1, day)}
            for day in (11, 12)
        ],
        case_management=[dict(zip(columns, case)) for case in cases],
    )
    assert values(backlog_df) == [(AS_OF, 1, 0, 1, 2, 1, 1)]
