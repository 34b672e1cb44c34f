"""Data quality report: the pass rate of each declared check on each input table."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.merge import union_by_name
from riskloom.operators.quality import (
    Check,
    in_range,
    length_in_range,
    check_date_order,
    not_null,
    one_of,
    plausible_date,
    compute_check_pass_rates,
)
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.sinks.warehouse import Table
from riskloom.sources.tables import Source

DEFAULT_CHECKS = {
    "transaction_events": (
        *not_null("customer_id"),
        in_range("transaction_amount", 0, 999_999_999),
    ),
    "user_activities": (
        *not_null("user_id", "activity_type"),
        in_range("risk_score", 0, 100),
    ),
    "security_incidents": (
        *not_null("incident_id"),
        one_of("severity_level", ["LOW", "MEDIUM", "HIGH", "CRITICAL"]),
    ),
    "customer_documents": (
        *not_null("customer_id", "document_type"),
        one_of("verification_status", ["VERIFIED", "PENDING", "REJECTED", "EXPIRED"]),
    ),
    "case_management": (
        *not_null("customer_id"),
        one_of("case_status", ["OPEN", "UNDER_REVIEW", "CLOSED", "ESCALATED"]),
    ),
    "interaction_events": (
        *not_null("customer_id", "channel", "touchpoint_id"),
        in_range("satisfaction_score", 1, 10),
        in_range("effort_score", 1, 7),
        length_in_range("message_content", 1, 5000),
        one_of("resolution_status", ["RESOLVED", "PENDING", "ESCALATED"]),
    ),
    "feedback_responses": (
        *not_null("customer_id", "survey_id"),
        in_range("response_value", 1, 10),
        length_in_range("response_text", 0, 2000),
    ),
}

REPORT = Table(
    "data_quality_report",
    """table_name string, column_name string, check_type string, passed bigint, failed bigint, pass_rate double,
    table_score double""",
    keys=("table_name", "column_name", "check_type"),
)


def date_checks(as_of: date) -> dict[str, tuple[Check, ...]]:
    """Return checks that dates are plausible on `as_of` and in chronological order."""
    return {
        "user_activities": (plausible_date("event_timestamp", as_of),),
        "sanctions_lists": (plausible_date("effective_date", as_of),),
        "customer_documents": (
            plausible_date("verification_date", as_of),
            check_date_order("expiry_date", "verification_date"),
        ),
        "case_management": (
            plausible_date("created_date", as_of),
            check_date_order("last_activity_date", "created_date"),
        ),
    }


def build_quality_report(
    source: Source, checks: Mapping[str, Sequence[Check]] = DEFAULT_CHECKS
) -> DataFrame:
    """Return one row per table and check, computed over all stored rows. Each table is scanned once."""
    return union_by_name(
        compute_check_pass_rates(source.read(table), table_checks).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, table_checks in checks.items()
    )


def run_quality_report(
    context: JobContext, quality_checks: Mapping[str, Sequence[Check]] = DEFAULT_CHECKS
) -> Report:
    """Run the null, range, length and allowed-value checks on the input tables and publish their scores."""
    with context.ledger.run("data_quality_report") as report:
        context.warehouse.publish(
            REPORT, build_quality_report(context.source, quality_checks)
        )
        counters = {
            "checks_with_failures": "count_if(failed > 0)",
            "lowest_table_score": "min(table_score)",
        }
        report.update(compute_counters(context.warehouse.read(REPORT), counters))
    return report
