"""Know your customer (KYC): verification status, risk scores, review dates, alerts and notifications."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.compliance.cases import DOCUMENT_NOTICE_DAYS
from riskloom.compliance.profiles import update_profiles
from riskloom.functions.arithmetic import zero_if_null, percentage
from riskloom.functions.grading import first_matching_label, label_by_threshold
from riskloom.operators.quality import (
    filter_valid_rows,
    check_date_order,
    not_null,
    one_of,
    filter_invalid_rows,
    split,
)
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.sinks.warehouse import Table

JOB_ID = "kyc_verification_daily"
CHECKS = (
    *not_null("customer_id", "document_type", "verification_status"),
    one_of("verification_status", ["VERIFIED", "PENDING", "REJECTED", "EXPIRED"]),
    check_date_order("expiry_date", "verification_date"),
)


@dataclass(frozen=True)
class KycRules:
    """Scoring rules and thresholds for KYC verification.

    Each `evidence` item is a SQL predicate over the profile columns and `document_verified`, weighted equally in the
    completeness score. A refresh is due `notice_days` before a document expires. The three `*_score` fields are
    inclusive lower bounds on the risk score.
    """

    evidence: Sequence[str] = (
        "document_verified",
        "address_verified",
        "income_verified",
        "source_of_funds_verified",
    )
    incomplete_below: int = 50
    exposed_person_points: int = 20
    review_days: int = 365
    notice_days: int = DOCUMENT_NOTICE_DAYS
    medium_risk_score: int = 60
    high_risk_score: int = 80
    alert_score: int = 80


LEVEL_THRESHOLDS = {"STANDARD": 50, "ENHANCED": 100}
OVERDUE_MESSAGE_PREFIX = "KYC refresh overdue. Last update: "
COUNTERS = {
    "incomplete_kyc": "count_if(kyc_status <> 'COMPLETE')",
    "refresh_required": "count_if(refresh_required)",
}

STATUS = Table(
    "daily_kyc_status",
    """customer_id string, process_date date, documents_pending bigint, completeness_score int, kyc_status string,
    refresh_required boolean, risk_assessment_score int, next_review_date date, verification_level string""",
    keys=("customer_id", "process_date"),
    partition_by=("process_date",),
)
FLAGGED = replace(STATUS, name="kyc_flagged_customers")
VERIFIED = replace(STATUS, name="kyc_verified_customers")
ALERTS = Table(
    "kyc_alerts",
    "customer_id string, alert_type string, risk_score int, alert_date date, due_date date, status string",
    keys=("customer_id", "alert_date"),
    partition_by=("alert_date",),
)
NOTIFICATIONS = Table(
    "regulatory_notifications",
    "customer_id string, notification_type string, issue_date date, priority string, description string",
    keys=("customer_id", "notification_type", "issue_date"),
    partition_by=("issue_date",),
)
DASHBOARD = Table(
    "kyc_dashboard_metrics",
    """metric_date date, total_profiles bigint, complete_kyc bigint, incomplete_kyc bigint, pending_documents bigint,
    high_risk_profiles bigint, completion_rate decimal(5,2)""",
    keys=("metric_date",),
)


def _is_complete() -> Column:
    return F.col("kyc_status") == "COMPLETE"


def _is_risk_at_least(threshold: int) -> Column:
    return F.col("risk_assessment_score") >= threshold


def needs_attention(rules: KycRules = KycRules()) -> Column:
    return (
        ~_is_complete()
        | F.col("refresh_required")
        | _is_risk_at_least(rules.alert_score)
    )


def kyc_status(
    documents: DataFrame, profiles: DataFrame, as_of: date, rules: KycRules = KycRules()
) -> DataFrame:
    """Compute the KYC status of each customer with a valid document record or an identity score."""
    document_status = F.col("verification_status")
    is_expiring = (document_status == "EXPIRED") | (
        F.col("expiry_date") <= as_of + timedelta(rules.notice_days)
    )
    document_summary = (
        filter_valid_rows(documents, CHECKS)
        .groupBy("customer_id")
        .agg(
            F.count_if(document_status == "PENDING").alias("pending"),
            F.bool_or(document_status == "VERIFIED").alias("document_verified"),
            F.bool_or(is_expiring).alias("expiring"),
            F.max("verification_date").alias("last_verified"),
        )
    )
    customers = document_summary.join(profiles, "customer_id", "full").filter(
        F.isnotnull("pending") | F.isnotnull("identity_score")
    )
    completeness = F.floor(
        sum(F.when(F.expr(predicate), 100).otherwise(0) for predicate in rules.evidence)
        / len(rules.evidence)
    )
    status_conditions = {
        "COMPLETE": (completeness == 100) & (F.col("pending") == 0),
        "INCOMPLETE": completeness < rules.incomplete_below,
    }
    pep_points = F.when(
        F.col("pep_check_status") == "HIT", rules.exposed_person_points
    ).otherwise(0)
    risk_score = 100 - zero_if_null("identity_score").cast("bigint") + pep_points
    derived_columns = {
        "process_date": F.lit(as_of),
        "documents_pending": zero_if_null("pending"),
        "completeness_score": completeness,
        "kyc_status": first_matching_label(status_conditions, "PARTIAL"),
        "refresh_required": F.col("expiring").eqNullSafe(True),
        "risk_assessment_score": F.greatest(F.lit(0), F.least(risk_score, F.lit(100))),
        "next_review_date": F.coalesce(
            F.date_add("last_verified", rules.review_days), F.lit(as_of)
        ),
        "verification_level": label_by_threshold(
            completeness, LEVEL_THRESHOLDS, "BASIC"
        ),
    }
    return STATUS.conform(customers.withColumns(derived_columns))


def build_review_alerts(status: DataFrame, rules: KycRules = KycRules()) -> DataFrame:
    """Build an alert for each customer whose KYC is not complete, is due for refresh or is high risk."""
    alert_conditions = {
        "INCOMPLETE_KYC": F.col("kyc_status") == "INCOMPLETE",
        "KYC_REFRESH_REQUIRED": F.col("refresh_required"),
        "HIGH_RISK_KYC": _is_risk_at_least(rules.alert_score),
    }
    return status.filter(needs_attention(rules)).select(
        "customer_id",
        first_matching_label(alert_conditions, "DOCUMENT_PENDING").alias("alert_type"),
        F.col("risk_assessment_score").alias("risk_score"),
        F.col("process_date").alias("alert_date"),
        F.col("next_review_date").alias("due_date"),
        F.lit("OPEN").alias("status"),
    )


def build_overdue_notifications(status: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a notification for each customer whose KYC is not complete and is past its review date.

    The description is null when `last_kyc_update` is null.
    """
    overdue = status.filter(
        ~_is_complete() & (F.col("next_review_date") < F.col("process_date"))
    )
    return overdue.join(profiles, "customer_id", "left").select(
        "customer_id",
        F.lit("KYC_OVERDUE").alias("notification_type"),
        F.col("process_date").alias("issue_date"),
        F.lit("HIGH").alias("priority"),
        F.concat(
            F.lit(OVERDUE_MESSAGE_PREFIX), F.col("last_kyc_update").cast("string")
        ).alias("description"),
    )


def build_rating_updates(status: DataFrame, rules: KycRules = KycRules()) -> DataFrame:
    """Build the `risk_rating` and `last_kyc_update` values to write back to customer profiles."""
    risk_conditions = {
        "HIGH": _is_risk_at_least(rules.high_risk_score),
        "MEDIUM": _is_risk_at_least(rules.medium_risk_score),
    }
    rating = first_matching_label(
        {**risk_conditions, "LOW": _is_complete()}, "PENDING"
    ).alias("risk_rating")
    return status.select(
        "customer_id", rating, F.col("process_date").alias("last_kyc_update")
    )


def build_dashboard_metrics(
    status: DataFrame, as_of: date, rules: KycRules = KycRules()
) -> DataFrame:
    """Aggregate daily KYC completion, customers with pending documents and high-risk customers into one row."""
    return status.agg(
        F.lit(as_of).alias("metric_date"),
        F.count("*").alias("total_profiles"),
        F.count_if(_is_complete()).alias("complete_kyc"),
        F.count_if(~_is_complete()).alias("incomplete_kyc"),
        F.count_if(F.col("documents_pending") > 0).alias("pending_documents"),
        F.count_if(_is_risk_at_least(rules.high_risk_score)).alias(
            "high_risk_profiles"
        ),
        percentage(F.count_if(_is_complete()), F.count("*")).alias("completion_rate"),
    )


def run_kyc_verification(
    context: JobContext, as_of: date, kyc_rules: KycRules = KycRules()
) -> Report:
    """Compute customer KYC statuses, raise alerts and notifications, and update profile risk ratings."""
    source = context.source
    warehouse = context.warehouse
    day = Period.of_day(as_of)
    with context.ledger.run(JOB_ID, day) as report:
        documents = source.read("customer_documents")
        profiles = source.read("customer_profiles")
        status = warehouse.replace_days(
            STATUS, kyc_status(documents, profiles, as_of, kyc_rules), day
        )
        flagged, verified = split(status, needs_attention(kyc_rules))
        context.together(
            lambda: warehouse.replace_days(FLAGGED, flagged, day),
            lambda: warehouse.replace_days(VERIFIED, verified, day),
            lambda: warehouse.append_new(
                ALERTS, build_review_alerts(status, kyc_rules)
            ),
            lambda: warehouse.append_new(
                NOTIFICATIONS, build_overdue_notifications(status, profiles)
            ),
            lambda: warehouse.upsert(
                DASHBOARD, build_dashboard_metrics(status, as_of, kyc_rules)
            ),
            lambda: update_profiles(context, build_rating_updates(status, kyc_rules)),
            lambda: context.quarantine(
                JOB_ID, filter_invalid_rows(documents, CHECKS), day
            ),
            lambda: report.update(compute_counters(status, COUNTERS)),
        )
    return report
