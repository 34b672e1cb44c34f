"""Tests for data exchanged with external systems: SAR filings and external KYC checks. All people are fictional."""

from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from riskloom.compliance import external_checks, filings, sar
from riskloom.plans.defaults import AS_OF
from tests.support import utc_datetime, to_records, make_transaction, values


def make_case(
    case_id: int, created_date: date, *transaction_ids: str, status: str = "ESCALATED"
) -> dict:
    escalation_fields = {"investigation_status": "UNDER_REVIEW", "escalation_level": 4}
    flags = [
        {"transaction_id": transaction_id, **escalation_fields}
        for transaction_id in transaction_ids
    ]
    details = {
        "customer_id": "ann",
        "case_type": "AML",
        "case_status": status,
        "priority_level": "HIGH",
    }
    return {
        "case_id": case_id,
        "created_date": created_date,
        "last_activity_date": created_date,
        "flags": flags,
        **details,
    }


def test_filings_export_valid_xml_once_and_update_cases(spark, context_of):
    transaction = make_transaction("t1", "2024-01-03 10:00", "70.50")
    context = context_of(
        case_management=[
            make_case(1, date(2024, 1, 5), "t1", "t1", "t2", "unknown"),
            make_case(2, date(2023, 11, 1), "unknown"),
            make_case(3, date(2024, 1, 5), "t1", status="OPEN"),
        ],
        transaction_events=[
            transaction,
            transaction,
            make_transaction("t2", "2024-01-04 10:00", "-9.50"),
        ],
        customer_profiles=[
            {"customer_id": "ann", "customer_name": 'A & <B>\r\n"Ç" 🙂\x01'}
        ],
    )
    warehouse = context.warehouse
    for day, expected_counts in (
        (AS_OF, (2, 1)),
        (AS_OF, (2, 1)),
        (AS_OF + timedelta(1), (0, 0)),
    ):
        sar.run_sar_generation(context, day)
        assert tuple(filings.run_sar_filings(context, day).values()) == expected_counts

    filings_df = warehouse.read(filings.FILINGS)
    assert values(filings_df, "case_id", "transaction_count", "transaction_total") == [
        (1, 2, Decimal(80)),
        (2, 0, 0),
    ]
    exported = values(
        spark.read.text(f"{warehouse.path}/{filings.EXPORT_FOLDER}"), "value"
    )
    assert exported == values(filings_df, "filing_xml")
    documents = {
        root.find("Case").get("id"): root
        for root in (ElementTree.fromstring(line) for (line,) in exported)
    }
    assert documents["1"].findtext("Subject/Name") == 'A & <B>\r\n"Ç" 🙂�'
    assert documents["1"].findtext("Transactions/Total") == "80.00"
    assert [
        item.text for item in documents["2"].iter("Document")
    ] == sar.COMMON_DOCUMENTS + sar.DOCUMENTS_BY_TYPE["AML"]
    assert values(
        warehouse.read(filings.CASES), "case_id", "filing_status", "last_activity_date"
    ) == [
        (1, "FILED", AS_OF),
        (2, "FILED_LATE", AS_OF),
        (3, None, date(2024, 1, 5)),
    ]


def test_checks_are_requested_once_and_latest_valid_verdicts_are_merged(
    spark, context_of
):
    verified_flags = dict.fromkeys(
        ["address_verified", "income_verified", "source_of_funds_verified"], True
    )
    passport = {
        "customer_id": "ann",
        "document_type": "PASSPORT",
        "verification_status": "PENDING",
    }
    context = context_of(
        customer_profiles=[
            {
                "customer_id": "ann",
                "customer_name": "Ann",
                "pep_check_status": "PENDING",
                **verified_flags,
            }
        ],
        customer_documents=[
            {"document_id": 1, **passport},
            {"document_id": 2, **passport, "customer_id": None},
        ],
    )
    warehouse = context.warehouse
    assert external_checks.run_check_requests(context, AS_OF)["records_processed"] == 3
    assert (
        external_checks.run_check_requests(context, AS_OF + timedelta(1))[
            "records_processed"
        ]
        == 0
    )
    assert external_checks.run_verdict_merge(context, AS_OF)["waiting"] == 3

    requests_by_service = {
        row["service"]: row
        for row in to_records(
            spark.read.json(f"{warehouse.path}/{external_checks.OUTBOX}")
        )
    }
    assert requests_by_service["PEP"]["subject"]["customer_name"] == "Ann"

    def make_verdict(service: str, outcome: str, day: int, **overrides) -> dict:
        defaults = {
            "customer_id": "ann",
            "document_id": 1,
            "received_at": utc_datetime(f"2024-02-{day:02}"),
        }
        return {
            **defaults,
            "verdict_id": 99 - day,
            "service": service,
            "outcome": outcome,
            **overrides,
        }

    valid = [
        make_verdict("DOCUMENT", "VERIFIED", 2),
        make_verdict("DOCUMENT", "REJECTED", 1),
        make_verdict("DOCUMENT", "ERROR", 3),
    ]
    valid += [
        make_verdict("IDENTITY", "CHECKED", 1, identity_score=90),
        make_verdict("PEP", "TIMEOUT", 1),
    ]
    invalid = [
        make_verdict("IDENTITY", "CHECKED", 2, identity_score=900),
        make_verdict("PEP", "VERIFIED", 2),
    ]
    invalid += [
        make_verdict("DOCUMENT", "VERIFIED", 1, document_id=2),
        make_verdict("PEP", "HIT", 1, customer_id=None),
    ]
    context_of(
        verification_verdicts=[*valid, *valid, *invalid, make_verdict("PEP", "HIT", 12)]
    )

    assert external_checks.run_verdict_merge(context, AS_OF) == {
        "records_processed": 3,
        "waiting": 0,
        "failed": 1,
    }
    assert spark.read.parquet(
        f"{warehouse.path}/quarantine/kyc_verdicts"
    ).count() == len(invalid)
    assert (
        external_checks.run_verdict_merge(context, AS_OF + timedelta(1))["failed"] == 0
    )
    status_df = warehouse.read(external_checks.CHECKED_STATUS)
    assert values(status_df, "kyc_status", "risk_assessment_score") == [
        ("COMPLETE", 10),
        ("COMPLETE", 30),
    ]
