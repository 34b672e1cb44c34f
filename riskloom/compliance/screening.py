"""Sanctions screening of customers and counterparties by name. No match at or above the threshold is missed."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.compliance.cases import false_positive_rate
from riskloom.compliance.profiles import update_profiles
from riskloom.compliance.sanctions_list import SANCTIONS_LIST, run_list_merge
from riskloom.functions.arithmetic import percentage
from riskloom.functions.grading import label_by_threshold
from riskloom.functions.text import normalize_name
from riskloom.operators.fuzzy import fuzzy_join
from riskloom.operators.merge import combine_summaries
from riskloom.operators.quality import (
    Check,
    filter_valid_rows,
    deduplicate_by_id,
    filter_invalid_rows,
    split,
)
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table, Warehouse

JOB_ID = "sanctions_screening_daily"
CHECKS = (Check("customer_name", "NAME", "name <> ''", "NO_NAME"),)

MATCH_SCORE = 85
HIGH_CONFIDENCE_SCORE = 90
ESCALATION_SCORE = 95
RISK_THRESHOLDS = {"MEDIUM_RISK": 70, "HIGH_RISK": 90}
STATUS_LOOKBACK_DAYS = 30
RECENT_LISTING_DAYS = 7
COUNTERS = {
    "matches_requiring_review": "count_if(requires_manual_review)",
    "high_match_scores": f"count_if(highest_match_score >= {HIGH_CONFIDENCE_SCORE})",
}

SCREENING = Table(
    "daily_sanctions_screening",
    """customer_id string, process_date date, total_matches bigint, auto_cleared_matches bigint,
    highest_match_score int, sanction_risk_level string, requires_manual_review boolean,
    escalation_required boolean, last_screening_date date""",
    keys=("customer_id", "process_date"),
    partition_by=("process_date",),
)
MATCHED_CUSTOMERS = replace(SCREENING, name="sanctions_matched_customers")
CLEARED_CUSTOMERS = replace(SCREENING, name="sanctions_cleared_customers")
ALERTS = Table(
    "sanctions_alerts",
    "customer_id string, alert_date date, match_score int, sanctions_list string, status string",
    keys=("customer_id", "alert_date"),
    partition_by=("alert_date",),
)
DASHBOARD = Table(
    "sanctions_dashboard_metrics",
    """metric_date date, customers_screened bigint, matches_found bigint, manual_reviews_required bigint,
    auto_cleared bigint, coverage_pct decimal(5,2), false_positive_rate decimal(5,2), recent_list_entries bigint""",
    keys=("metric_date",),
)
MATCHED_PARTIES = Table(
    "sanctions_matched_transactions",
    """transaction_id string, list_id bigint, customer_id string, counterparty_name string,
    transaction_amount decimal(15,2), match_score int, process_date date""",
    keys=("transaction_id", "list_id"),
    partition_by=("process_date",),
)
CLEARED_PARTIES = Table(
    "sanctions_cleared_transactions",
    """transaction_id string, customer_id string, counterparty_name string, transaction_amount decimal(15,2),
    process_date date""",
    keys=("transaction_id",),
    partition_by=("process_date",),
)


def with_normalized_name(rows: DataFrame, column: str) -> DataFrame:
    """Add a normalised `name` column and materialise the result to avoid recomputation."""
    return materialize(rows.withColumn("name", normalize_name(column)))


def match_names_to_list(
    named: DataFrame, entries: DataFrame, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Fuzzy-match each distinct `name` to list entries, keeping the best score across an entry's name and aliases."""
    name_variants = F.concat(
        F.array("entity_name"), F.split(F.coalesce("aliases", F.lit("")), ";")
    )
    entry_columns = [
        column
        for column in ("list_id", *SANCTIONS_LIST.keys, "jurisdiction")
        if column in entries.columns
    ]
    normalized_variants = with_normalized_name(
        entries.select(*entry_columns, F.explode(name_variants).alias("spelling")),
        "spelling",
    )
    listed_names = normalized_variants.withColumnRenamed("name", "listed_name")
    pairs = fuzzy_join(
        named.select("name"), listed_names.select("listed_name"), match_score
    )
    max_score = F.max("match_score").alias("match_score")
    return materialize(
        pairs.join(listed_names, "listed_name")
        .groupBy("name", *entry_columns)
        .agg(max_score)
    )


def is_auto_cleared() -> Column:
    """Return a predicate for matches that skip review: low confidence and listed outside the customer's country."""
    return (
        (F.col("match_score") < HIGH_CONFIDENCE_SCORE)
        & (F.col("home_country") != F.col("jurisdiction"))
    ).eqNullSafe(True)


def match_customers_to_list(profiles: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per customer and matching sanctions list entry."""
    customers = with_normalized_name(
        profiles.select("customer_id", "customer_name", "home_country"), "customer_name"
    )
    hot_keys = find_hot_keys(customers, "name")
    matched = salted_join(
        customers,
        match_names_to_list(customers, entries),
        ["name"],
        hot_keys,
        "customer_id",
        "inner",
    )
    return matched.select(
        "customer_id",
        "list_id",
        *SANCTIONS_LIST.keys,
        "match_score",
        is_auto_cleared().alias("auto_cleared"),
    )


def screen_customers(
    named: DataFrame, entries: DataFrame, as_of: date, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Screen each profile with a non-empty `name`, evaluating each distinct name and country pair once."""
    customers = filter_valid_rows(named, CHECKS).withColumn(
        "identity", F.struct("name", "home_country")
    )
    match_summary = (
        customers.select("identity", "name", "home_country")
        .distinct()
        .join(match_names_to_list(customers, entries, match_score), "name")
        .groupBy("identity")
        .agg(
            F.count("*").alias("total_matches"),
            F.count_if(is_auto_cleared()).alias("auto_cleared_matches"),
            F.max("match_score").alias("highest_match_score"),
        )
    )
    screened = salted_join(
        customers,
        match_summary,
        ["identity"],
        find_hot_keys(customers, "identity"),
        "customer_id",
    )
    max_score = F.col("highest_match_score")
    derived_columns = {
        "process_date": F.lit(as_of),
        "sanction_risk_level": label_by_threshold(
            max_score, RISK_THRESHOLDS, "LOW_RISK"
        ),
        "requires_manual_review": F.col("total_matches")
        > F.col("auto_cleared_matches"),
        "escalation_required": max_score >= ESCALATION_SCORE,
        "last_screening_date": F.lit(as_of),
    }
    return SCREENING.conform(
        screened.fillna(0, match_summary.columns[1:]).withColumns(derived_columns)
    )


def review_alerts(screening_results: DataFrame) -> DataFrame:
    """Build one alert per customer requiring manual review, regardless of how many lists they match."""
    return screening_results.filter("requires_manual_review").selectExpr(
        "customer_id",
        "process_date AS alert_date",
        "highest_match_score AS match_score",
        "'MULTIPLE' AS sanctions_list",
        "'PENDING' AS status",
    )


def build_status_updates(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Derive each customer's `sanction_status` from their highest stored match score over the last 30 days."""
    recent_results = warehouse.read(
        SCREENING, Period.of_day(as_of).with_history(STATUS_LOOKBACK_DAYS)
    )
    status = label_by_threshold(
        F.max("highest_match_score"), RISK_THRESHOLDS, "LOW_RISK"
    )
    return recent_results.groupBy("customer_id").agg(status.alias("sanction_status"))


def dashboard(
    screening_results: DataFrame,
    profiles: DataFrame,
    entries: DataFrame,
    cases: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate daily screening volume, reviews, coverage, false positives and list freshness into one row."""
    review_count = F.count_if("requires_manual_review")
    is_recent = F.col("effective_date") >= as_of - timedelta(RECENT_LISTING_DAYS)
    metrics = combine_summaries(
        screening_results.agg(
            F.count("*").alias("customers_screened"),
            review_count.alias("matches_found"),
            review_count.alias("manual_reviews_required"),
            F.count_if(F.col("auto_cleared_matches") > 0).alias("auto_cleared"),
        ),
        profiles.agg(F.count("*").alias("customers")),
        entries.agg(F.count_if(is_recent).alias("recent_list_entries")),
        false_positive_rate(cases, "SANCTIONS", as_of),
    )
    coverage = percentage(F.col("customers_screened"), F.col("customers"))
    return metrics.withColumns({"metric_date": F.lit(as_of), "coverage_pct": coverage})


def run_sanctions_screening(
    context: JobContext, as_of: date, match_score: int = MATCH_SCORE
) -> Report:
    """Update the sanctions list, screen every customer against it, and write results, alerts and statuses."""
    source = context.source
    warehouse = context.warehouse
    day = Period.of_day(as_of)
    with context.ledger.run(JOB_ID, day) as report:
        profiles = source.read("customer_profiles")
        cases = source.read("case_management")
        normalized_profiles, _ = context.together(
            lambda: with_normalized_name(profiles, "customer_name"),
            lambda: run_list_merge(context, Period.of_day(as_of - timedelta(1))),
        )
        entries = warehouse.read(SANCTIONS_LIST)
        screening_results = warehouse.replace_days(
            SCREENING,
            screen_customers(normalized_profiles, entries, as_of, match_score),
            day,
        )
        matched, cleared = split(screening_results, F.col("total_matches") > 0)
        context.together(
            lambda: warehouse.replace_days(MATCHED_CUSTOMERS, matched, day),
            lambda: warehouse.replace_days(CLEARED_CUSTOMERS, cleared, day),
            lambda: warehouse.append_new(ALERTS, review_alerts(screening_results)),
            lambda: warehouse.upsert(
                DASHBOARD, dashboard(screening_results, profiles, entries, cases, as_of)
            ),
            lambda: update_profiles(context, build_status_updates(warehouse, as_of)),
            lambda: context.quarantine(
                JOB_ID, filter_invalid_rows(normalized_profiles, CHECKS), day
            ),
            lambda: report.update(compute_counters(screening_results, COUNTERS)),
        )
    return report


def run_party_screening(
    context: JobContext, period: Period = ALL_DAYS, match_score: int = MATCH_SCORE
) -> Report:
    """Screen the period's counterparties and write matched and cleared transactions to separate tables.

    Counterparty names are deduplicated first, so each distinct name is matched only once.
    """
    source = context.source
    warehouse = context.warehouse
    join_keys = ["counterparty_name"]
    with context.ledger.run("sanctions_party_screening", period) as report:
        transactions = (
            source.read("transaction_events")
            .filter(
                period.holds_time("transaction_timestamp")
                & F.isnotnull("counterparty_name")
            )
            .withColumn("process_date", F.to_date("transaction_timestamp"))
        )
        counterparty_names = with_normalized_name(
            transactions.select(*join_keys).distinct(), "counterparty_name"
        )
        name_matches = match_names_to_list(
            counterparty_names, source.read("sanctions_lists"), match_score
        )
        counterparty_matches = materialize(
            counterparty_names.join(name_matches, "name")
        )
        deduplicated = deduplicate_by_id(transactions, *CLEARED_PARTIES.schema.names)
        hot_keys = find_hot_keys(transactions, *join_keys)

        def join_and_write(table: Table, how: str) -> int:
            joined = salted_join(
                deduplicated,
                counterparty_matches,
                join_keys,
                hot_keys,
                "transaction_id",
                how,
            )
            return (
                warehouse.replace_days(table, joined, period)
                .select("transaction_id")
                .distinct()
                .count()
            )

        matched_count, cleared_count = context.together(
            lambda: join_and_write(MATCHED_PARTIES, "inner"),
            lambda: join_and_write(CLEARED_PARTIES, "left_anti"),
        )
        report.update(
            records_processed=matched_count + cleared_count,
            matched=matched_count,
            cleared=cleared_count,
        )
    return report
