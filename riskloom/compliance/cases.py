"""Metrics for case management investigations and the compliance backlog."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import zero_if_null, percentage
from riskloom.functions.grading import first_matching_label
from riskloom.operators.merge import combine_summaries
from riskloom.plans.period import Period

MONITORED_CASE_TYPES = ("AML", "SANCTIONS")
FALSE_POSITIVE_DAYS = 30
ESCALATED_LEVEL = 3
AGEING_DAYS = 45
DOCUMENT_NOTICE_DAYS = 30
ACTIVE_CUSTOMER_DAYS = 31


def count_escalated_flags() -> Column:
    """Count a case's flags that are under review at or above `ESCALATED_LEVEL`."""

    def is_escalated(flag: Column) -> Column:
        return (flag["investigation_status"] == "UNDER_REVIEW") & (
            flag["escalation_level"] >= ESCALATED_LEVEL
        )

    return zero_if_null(F.array_size(F.filter("flags", is_escalated)))


def is_document_due(as_of: date) -> Column:
    """Return a predicate for documents that are pending verification, expired or expiring soon."""
    is_expiring = F.col("expiry_date") <= as_of + timedelta(DOCUMENT_NOTICE_DAYS)
    return F.col("verification_status").isin("PENDING", "EXPIRED") | is_expiring


def get_due_documents(documents: DataFrame, as_of: date) -> DataFrame:
    """Return the documents counted in the backlog, each with its due reason and days until expiry."""
    status = F.col("verification_status")
    days_left = F.datediff("expiry_date", F.lit(as_of))
    reason = first_matching_label(
        {
            "EXPIRED": (status == "EXPIRED") | (days_left < 0),
            "PENDING": status == "PENDING",
        },
        "EXPIRING",
    )
    return documents.filter(is_document_due(as_of)).select(
        "document_id",
        "customer_id",
        "document_type",
        reason.alias("due_reason"),
        days_left.alias("days_left"),
    )


def compute_daily_false_positive_rates(cases: DataFrame, period: Period) -> DataFrame:
    """Compute the percentage of false-positive flags per day and monitored case type, with a 30-day lookback."""
    keys = ["case_type", "metric_date"]
    flag_date = F.col("flag_date")
    is_false_positive = F.col("investigation_status") == "FALSE_POSITIVE"
    trailing_counts = (
        cases.filter(F.col("case_type").isin(*MONITORED_CASE_TYPES))
        .select("case_type", F.inline("flags"))
        .filter(period.with_history(FALSE_POSITIVE_DAYS).holds_day("flag_date"))
        .groupBy("case_type", flag_date)
        .agg(
            F.count("*").alias("flags"),
            F.count_if(is_false_positive).alias("dismissed"),
        )
        .withColumn(
            "metric_date",
            F.explode(F.sequence(flag_date, flag_date + FALSE_POSITIVE_DAYS)),
        )
        .groupBy(*keys)
        .agg(
            F.sum("flags").alias("flag_count"),
            F.sum("dismissed").alias("false_positives"),
        )
    )
    calendar = period.calendar(cases.sparkSession, "metric_date")
    date_spine = calendar.withColumn(
        "case_type", F.explode(F.lit(list(MONITORED_CASE_TYPES)))
    )
    rate = percentage(F.col("false_positives"), F.col("flag_count")).cast(
        "decimal(5,2)"
    )
    return (
        date_spine.join(trailing_counts, keys, "left")
        .fillna(0)
        .withColumn("false_positive_rate", rate)
    )


def false_positive_rate(
    cases: DataFrame, case_type: str, metric_date: date
) -> DataFrame:
    """Return a single-row DataFrame with the `false_positive_rate` for the given case type and date."""
    rates = compute_daily_false_positive_rates(cases, Period.of_day(metric_date))
    return rates.filter(F.col("case_type") == case_type).select("false_positive_rate")


def summarize_backlog(
    documents: DataFrame, profiles: DataFrame, cases: DataFrame, as_of: date
) -> DataFrame:
    """Return a single row of compliance backlog counts, computed from the unvalidated source tables."""
    status = F.col("case_status")
    is_ageing = (status != "CLOSED") & (
        F.col("created_date") <= as_of - timedelta(AGEING_DAYS)
    )
    counts = combine_summaries(
        documents.agg(F.count_if(is_document_due(as_of)).alias("documents_due")),
        profiles.agg(
            F.count_if(F.col("pep_check_status") == "PENDING").alias(
                "pending_pep_checks"
            ),
            F.count_if(
                F.col("last_kyc_update") >= as_of - timedelta(ACTIVE_CUSTOMER_DAYS)
            ).alias("active_customers"),
        ),
        cases.agg(
            zero_if_null(F.sum(count_escalated_flags())).alias("escalated_flags"),
            F.count_if(
                (status == "UNDER_REVIEW") & (F.col("priority_level") == "HIGH")
            ).alias("open_high_cases"),
            F.count_if(is_ageing).alias("ageing_cases"),
        ),
    )
    return counts.select(F.lit(as_of).alias("as_of"), "*")
