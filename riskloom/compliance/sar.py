"""Suspicious activity reports (SARs): candidate cases, filing deadlines and filing packages."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.compliance import aml, kyc
from riskloom.compliance.cases import count_escalated_flags
from riskloom.functions.arithmetic import zero_if_null
from riskloom.functions.grading import first_matching_label, map_lookup
from riskloom.operators.merge import union_by_name
from riskloom.operators.quality import (
    filter_valid_rows,
    not_null,
    one_of,
    filter_invalid_rows,
)
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.sinks.warehouse import Table

JOB_ID = "sar_generation_daily"
CHECKS = (
    *not_null("customer_id", "created_date", "case_status"),
    one_of("case_status", ["OPEN", "UNDER_REVIEW", "ESCALATED", "CLOSED"]),
)

# A SAR is due FILING_DAYS after case creation. The URGENT and HIGH thresholds are days remaining until that deadline.
FILING_DAYS = 60
URGENT_DAYS = 7
HIGH_PRIORITY_DAYS = 21

# Documents required for every filing, plus additional documents by activity type.
COMMON_DOCUMENTS = ["CASE_NARRATIVE", "CUSTOMER_IDENTIFICATION"]
DOCUMENTS_BY_TYPE = {
    "AML": ["TRANSACTION_RECORDS", "SOURCE_OF_FUNDS"],
    "FRAUD": ["TRANSACTION_RECORDS", "LOSS_STATEMENT"],
    "SANCTIONS": ["SCREENING_RESULTS"],
    "KYC": ["VERIFICATION_HISTORY"],
}
COUNTERS = {
    "sars_requiring_filing": "count_if(sar_threshold_met)",
    "urgent_sars": "count_if(filing_priority = 'URGENT')",
}

CANDIDATES = Table(
    "daily_sar_candidates",
    """case_id bigint, process_date date, customer_id string, suspicious_activity_type string,
    escalated_flags bigint, reportable_alerts bigint, kyc_flagged boolean, sar_threshold_met boolean,
    sar_status string, regulatory_deadline date, filing_priority string, required_documentation array<string>""",
    keys=("case_id", "process_date"),
    partition_by=("process_date",),
)
PACKAGES = Table(
    "sar_packages",
    """case_id bigint, customer_id string, package_date date, sar_type string, filing_status string,
    regulatory_deadline date, package_content string""",
    keys=("case_id",),
    partition_by=("package_date",),
)
COMPLIANCE_REPORT = Table(
    "sar_compliance_report",
    """report_level string, suspicious_activity_type string, filing_priority string, candidates bigint,
    requiring_filing bigint, approaching_deadlines bigint, regulatory_breaches bigint, process_date date""",
    keys=(
        "process_date",
        "report_level",
        "suspicious_activity_type",
        "filing_priority",
    ),
    partition_by=("process_date",),
)


def build_sar_candidates(
    cases: DataFrame, aml_alerts: DataFrame, kyc_flagged: DataFrame, as_of: date
) -> DataFrame:
    """Return each valid, non-closed case with its customer's AML and KYC evidence and its filing deadline."""
    # A customer has at most one alert per day and type, so the date range bounds the size of the collect_list array.
    evidence = (
        union_by_name(
            [
                aml_alerts.filter("regulatory_reportable").select(
                    "customer_id", "process_date"
                ),
                kyc_flagged.select("customer_id", F.lit(True).alias("flagged")),
            ]
        )
        .groupBy("customer_id")
        .agg(
            F.collect_list("process_date").alias("alert_days"),
            F.bool_or("flagged").alias("flagged"),
        )
    )
    case_status = F.col("case_status")
    activity_type = F.coalesce("case_type", F.lit("UNKNOWN"))
    active_cases = (
        filter_valid_rows(cases, CHECKS)
        .filter(case_status != "CLOSED")
        .withColumn("escalated_flags", count_escalated_flags())
    )
    alert_count = zero_if_null(
        F.array_size(F.filter("alert_days", lambda day: day >= F.col("created_date")))
    )
    joined = salted_join(
        active_cases,
        evidence,
        ["customer_id"],
        find_hot_keys(active_cases, "customer_id"),
        "case_id",
    )

    is_escalated = F.col("priority_level").eqNullSafe("HIGH") & (
        F.col("escalated_flags") > 0
    )
    threshold_met = is_escalated | (F.col("reportable_alerts") > 0)
    deadline = F.date_add("created_date", FILING_DAYS)
    days_left = F.datediff(deadline, F.lit(as_of))
    priority_conditions = {
        "URGENT": days_left <= URGENT_DAYS,
        "HIGH": days_left <= HIGH_PRIORITY_DAYS,
    }
    additional_documents = F.coalesce(
        map_lookup(activity_type, DOCUMENTS_BY_TYPE), F.array()
    )
    derived_columns = {
        "process_date": F.lit(as_of),
        "suspicious_activity_type": activity_type,
        "kyc_flagged": F.col("flagged").eqNullSafe(True),
        "sar_threshold_met": threshold_met,
        "sar_status": F.when(
            threshold_met & (case_status != "OPEN"), "READY"
        ).otherwise("DRAFT"),
        "regulatory_deadline": deadline,
        "filing_priority": first_matching_label(priority_conditions, "NORMAL"),
        "required_documentation": F.concat(
            F.lit(COMMON_DOCUMENTS), additional_documents
        ),
    }
    return CANDIDATES.conform(
        joined.withColumn("reportable_alerts", alert_count).withColumns(derived_columns)
    )


def build_filing_packages(candidates: DataFrame) -> DataFrame:
    """Build a JSON filing package for each candidate with READY status."""
    content = F.struct(
        "customer_id",
        "case_id",
        F.col("suspicious_activity_type").alias("activity_type"),
        F.col("required_documentation").alias("documentation"),
        F.col("filing_priority").alias("priority"),
        F.col("regulatory_deadline").alias("deadline"),
    )
    return candidates.filter(F.col("sar_status") == "READY").select(
        "case_id",
        "customer_id",
        F.col("process_date").alias("package_date"),
        F.col("suspicious_activity_type").alias("sar_type"),
        F.lit("READY_FOR_FILING").alias("filing_status"),
        "regulatory_deadline",
        F.to_json(content, {"ignoreNullFields": "false"}).alias("package_content"),
    )


def build_compliance_report(candidates: DataFrame, as_of: date) -> DataFrame:
    """Count required filings, approaching deadlines and breaches by type and priority, by type, and in total."""
    requires_filing = F.col("sar_threshold_met")
    deadline = F.col("regulatory_deadline")
    counts = (
        F.count("*").alias("candidates"),
        F.count_if(requires_filing).alias("requiring_filing"),
        F.count_if(deadline <= as_of + timedelta(URGENT_DAYS)).alias(
            "approaching_deadlines"
        ),
        F.count_if(requires_filing & (deadline < as_of)).alias("regulatory_breaches"),
    )
    # Use a global aggregate for the total because, unlike a rollup, it returns a row even for empty input.
    dimensions = ["suspicious_activity_type", "filing_priority"]
    grouping_sets = {"DETAIL": dimensions, "TYPE": dimensions[:1], "TOTAL": []}
    return union_by_name(
        candidates.groupBy(*keys)
        .agg(*counts)
        .select(F.lit(level).alias("report_level"), "*")
        for level, keys in grouping_sets.items()
    ).fillna("ALL", dimensions)


def run_sar_generation(context: JobContext, as_of: date) -> Report:
    """Join open cases with stored AML and KYC results, then write SAR candidates, packages and a compliance report."""
    warehouse = context.warehouse
    day = Period.of_day(as_of)
    with context.ledger.run(JOB_ID, day) as report:
        cases = context.source.read("case_management")
        candidates = build_sar_candidates(
            cases, warehouse.read(aml.ALERTS), warehouse.read(kyc.FLAGGED, day), as_of
        )
        stored_candidates = warehouse.replace_days(CANDIDATES, candidates, day)
        summary = build_compliance_report(stored_candidates, as_of).withColumn(
            "process_date", F.lit(as_of)
        )
        deadline_counters = {
            "approaching_deadlines": f"count_if(datediff(regulatory_deadline, process_date) <= {URGENT_DAYS})"
        }
        context.together(
            lambda: warehouse.append_new(
                PACKAGES, build_filing_packages(stored_candidates)
            ),
            lambda: warehouse.replace_days(COMPLIANCE_REPORT, summary, day),
            lambda: context.quarantine(JOB_ID, filter_invalid_rows(cases, CHECKS), day),
            lambda: report.update(
                compute_counters(stored_candidates, COUNTERS | deadline_counters)
            ),
        )
    return report
