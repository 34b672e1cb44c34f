"""Financial-crime queries. Each takes a directory of input tables and returns a DataFrame.

Results backed by a table are written to a temporary warehouse with the same write logic as their job, then read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.compliance import (
    aml,
    cases,
    chain,
    external_checks,
    filings,
    kyc,
    profiles,
    sanctions_list,
    sar,
    screening,
    validation,
)
from riskloom.plans.context import JobContext
from riskloom.plans.defaults import AS_OF, REPORTING_PERIOD
from riskloom.plans.period import Period
from riskloom.scratch import materialize
from riskloom.sources.tables import Source


def _load_candidate_transactions(source: Source) -> DataFrame:
    return aml.get_candidate_transactions(
        source.read("transaction_events"), source.read("reference_data")
    )


def _load_screening_results(source: Source, entries: DataFrame) -> DataFrame:
    customers = source.read("customer_profiles").select(
        "customer_id", "customer_name", "home_country"
    )
    return screening.screen_customers(
        screening.with_normalized_name(customers, "customer_name"), entries, AS_OF
    )


def _load_kyc_status(source: Source) -> DataFrame:
    return kyc.kyc_status(
        source.read("customer_documents"), source.read("customer_profiles"), AS_OF
    )


def _load_sar_candidates(source: Source) -> DataFrame:
    flagged = _load_kyc_status(source).filter(kyc.needs_attention())
    return sar.build_sar_candidates(
        source.read("case_management"), aml.read_alerts(source), flagged, AS_OF
    )


def transaction_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction with its failed null, range and currency checks."""
    context = JobContext.temporary(spark, sf_dir)
    validation.run_validation(context)
    return validation.read_validation_results(context.warehouse)


def aml_structuring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return payments just under the reporting threshold where a customer made three or more within three days."""
    return aml.detect_structuring(
        _load_candidate_transactions(Source(spark, sf_dir))
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_timestamp",
        "transaction_amount",
        "window_count",
        F.col("window_amount").cast("decimal(25,2)"),
        "window_first",
    )


def aml_transaction_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions that match a fan-in, fan-out, rapid-movement or round-amount pattern."""
    return aml.detect_laundering_patterns(
        _load_candidate_transactions(Source(spark, sf_dir))
    ).select(
        "transaction_id",
        "transaction_pattern",
        "customer_id",
        "process_date",
        "transaction_amount",
    )


def aml_threshold_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a regulatory report for each customer and day with a transaction at or above the threshold."""
    context = JobContext.temporary(spark, sf_dir)
    valid, _ = validation.validate(
        context.source.read("transaction_events"), context.source.read("reference_data")
    )
    context.warehouse.append_new(aml.REPORTS, aml.build_threshold_reports(valid))
    return context.warehouse.read(aml.REPORTS)


def aml_monitoring_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return risk-rated anti-money-laundering alerts per day, customer and type."""
    context = JobContext.temporary(spark, sf_dir)
    aml.run_aml_monitoring(context)
    return context.warehouse.read(aml.ALERTS)


def false_positive_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trailing 30-day false positive rates of AML and sanctions flags for each day."""
    return cases.compute_daily_false_positive_rates(
        Source(spark, sf_dir).read("case_management"), REPORTING_PERIOD
    )


def compliance_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the documents, checks, flags and cases awaiting compliance review."""
    read = Source(spark, sf_dir).read
    return cases.summarize_backlog(
        read("customer_documents"),
        read("customer_profiles"),
        read("case_management"),
        AS_OF,
    )


def sanctions_list_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sanctions list after merging its feeds, with each entry's merge action."""
    context = JobContext.temporary(spark, sf_dir)
    sanctions_list.run_list_merge(context)
    return context.warehouse.read(sanctions_list.MERGE_LOG)


def sanctions_name_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers whose name is at least 85% similar to a sanctioned name or alias."""
    source = Source(spark, sf_dir)
    return screening.match_customers_to_list(
        source.read("customer_profiles"), source.read("sanctions_lists")
    )


def sanctions_party_screening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions whose counterparty matches the sanctions list."""
    context = JobContext.temporary(spark, sf_dir)
    screening.run_party_screening(context)
    return context.warehouse.read(screening.MATCHED_PARTIES).drop("process_date")


def sanctions_screening_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the result of screening each customer against the updated sanctions list."""
    context = JobContext.temporary(spark, sf_dir)
    screening.run_sanctions_screening(context, AS_OF)
    return context.warehouse.read(screening.SCREENING)


def sanctions_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a pending alert for each customer with a sanctions match that needs review."""
    context = JobContext.temporary(spark, sf_dir)
    screened = _load_screening_results(
        context.source, sanctions_list.read_merged_list(context.source)
    )
    context.warehouse.append_new(screening.ALERTS, screening.review_alerts(screened))
    return context.warehouse.read(screening.ALERTS)


def sanctions_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily metrics for screening volume, reviews, coverage, false positives and list freshness."""
    context = JobContext.temporary(spark, sf_dir)
    source = context.source
    entries = materialize(sanctions_list.read_merged_list(source))
    metrics = screening.dashboard(
        _load_screening_results(source, entries),
        source.read("customer_profiles"),
        entries,
        source.read("case_management"),
        AS_OF,
    )
    context.warehouse.upsert(screening.DASHBOARD, metrics)
    return context.warehouse.read(screening.DASHBOARD)


def kyc_documents_due(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that are pending, expired or about to expire."""
    return cases.get_due_documents(
        Source(spark, sf_dir).read("customer_documents"), AS_OF
    )


def kyc_verification_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's KYC status, risk score and review date."""
    context = JobContext.temporary(spark, sf_dir)
    kyc.run_kyc_verification(context, AS_OF)
    return context.warehouse.read(kyc.STATUS)


def kyc_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each customer whose KYC is not complete, is due for refresh or is high risk."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.append_new(
        kyc.ALERTS, kyc.build_review_alerts(_load_kyc_status(context.source))
    )
    return context.warehouse.read(kyc.ALERTS)


def kyc_overdue_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a regulatory notification for each customer whose KYC is not complete and is past its review date."""
    context = JobContext.temporary(spark, sf_dir)
    overdue = kyc.build_overdue_notifications(
        _load_kyc_status(context.source), context.source.read("customer_profiles")
    )
    context.warehouse.append_new(kyc.NOTIFICATIONS, overdue)
    return context.warehouse.read(kyc.NOTIFICATIONS)


def kyc_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily metrics for KYC completion, pending documents and high-risk customers."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.upsert(
        kyc.DASHBOARD,
        kyc.build_dashboard_metrics(_load_kyc_status(context.source), AS_OF),
    )
    return context.warehouse.read(kyc.DASHBOARD)


def kyc_external_verification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each check sent to an external service with its merged verdict, or a FAILED or WAITING status."""
    context = JobContext.temporary(spark, sf_dir)
    external_checks.run_check_requests(context, AS_OF)
    external_checks.run_verdict_merge(context, AS_OF)
    return context.warehouse.read(external_checks.OUTCOMES).drop(
        "request_id", *external_checks.DETAIL_COLUMNS
    )


def customer_profile_risk_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each profile's risk columns after applying the day's sanctions and KYC updates."""
    context = JobContext.temporary(spark, sf_dir)
    source = context.source
    warehouse = context.warehouse
    screened = _load_screening_results(source, sanctions_list.read_merged_list(source))
    warehouse.replace_days(screening.SCREENING, screened, Period.of_day(AS_OF))
    updates = {
        "sanctions_updated": screening.build_status_updates(warehouse, AS_OF),
        "kyc_updated": materialize(kyc.build_rating_updates(_load_kyc_status(source))),
    }
    profiles.update_profiles(context, *updates.values())

    risk_columns = "sanction_status", "risk_rating", "last_kyc_update"
    updated_profiles = warehouse.read(profiles.PROFILES).select(
        "customer_id", *risk_columns
    )
    for flag_column, update in updates.items():
        updated_profiles = updated_profiles.join(
            update.select("customer_id", F.lit(True).alias(flag_column)),
            "customer_id",
            "left",
        )
    return updated_profiles.fillna(False, list(updates))


def sar_generation_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each open case as a suspicious activity report (SAR) candidate, with its deadline and priority."""
    context = JobContext.temporary(spark, sf_dir)
    context.together(
        lambda: aml.run_aml_monitoring(context),
        lambda: kyc.run_kyc_verification(context, AS_OF),
    )
    sar.run_sar_generation(context, AS_OF)
    return context.warehouse.read(sar.CANDIDATES)


def sar_packages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a JSON filing package for each SAR candidate with READY status."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.append_new(
        sar.PACKAGES, sar.build_filing_packages(_load_sar_candidates(context.source))
    )
    return context.warehouse.read(sar.PACKAGES)


def sar_compliance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count required filings, approaching deadlines and breaches by activity type and priority, with subtotals."""
    return sar.build_compliance_report(
        materialize(_load_sar_candidates(Source(spark, sf_dir))), AS_OF
    )


def sar_regulator_filings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the XML filing for each ready package, after exporting it and recording it on its case."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.append_new(
        sar.PACKAGES, sar.build_filing_packages(_load_sar_candidates(context.source))
    )
    filings.run_sar_filings(context, AS_OF)
    return context.warehouse.read(filings.FILINGS)


def financial_crime_chain_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the four financial-crime jobs in dependency order and return their daily counters."""
    context = JobContext.temporary(spark, sf_dir)
    chain.run_financial_crime_chain(context, AS_OF)
    return chain.build_financial_crime_metrics(context)
