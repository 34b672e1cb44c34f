"""Anti-money-laundering (AML) monitoring: daily alerts for large transactions, structuring and laundering patterns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.compliance.cases import false_positive_rate
from riskloom.compliance.validation import validate
from riskloom.functions.dates import HOUR
from riskloom.functions.grading import all_matching_labels, map_lookup
from riskloom.functions.text import joined
from riskloom.operators.merge import union_by_name
from riskloom.operators.quality import deduplicate_by_id
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.operators.temporal import flag_recent_event, with_trailing_window_stats
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table
from riskloom.sources.lookups import codes, flag_lookup_matches
from riskloom.sources.tables import Source

JOB_ID = "aml_monitoring_daily"


@dataclass(frozen=True)
class AmlLimits:
    """AML rule configuration and thresholds. Amounts are in the home currency.

    `extra_patterns` maps custom pattern names to SQL predicates on a transaction. `disabled_rules` lists the alert
    types or patterns to disable.
    """

    reporting_threshold: int = 10_000
    structuring_floor: int = 5_000
    structuring_count: int = 3
    structuring_hours: int = 72
    fan_counterparties: int = 5
    rapid_amount: int = 1_000
    rapid_hours: int = 24
    round_amount: int = 1_000
    report_due_days: int = 10
    extra_patterns: Mapping[str, str] = field(default_factory=dict)
    disabled_rules: Sequence[str] = ()

    def __post_init__(self):
        if unknown_rules := sorted(
            {*self.disabled_rules}
            - {*ALERT_TYPE_POINTS, *PATTERNS, *self.extra_patterns}
        ):
            raise ValueError(f"cannot switch off the unknown rules {unknown_rules}")

    @property
    def lookback_days(self) -> int:
        return -(-max(self.structuring_hours, self.rapid_hours) // 24)


FAN_PATTERNS = {"TRANSFER_IN": "FAN_IN", "TRANSFER_OUT": "FAN_OUT"}
PATTERNS = (*FAN_PATTERNS.values(), "RAPID_MOVEMENT", "ROUND_AMOUNT")

# The risk score is the alert type's points plus 2 per transaction, capped at 45. HIGH severity adds another 50.
ALERT_TYPE_POINTS = {"PATTERN": 15, "THRESHOLD": 25, "STRUCTURING": 35}
MAX_RULE_POINTS = 45
HIGH_SEVERITY_POINTS = 50

COUNTERS = {
    "high_risk_alerts": "count_if(alert_severity = 'HIGH')",
    "regulatory_reportable": "count_if(regulatory_reportable)",
    "structuring_alerts": "count_if(alert_type = 'STRUCTURING')",
}

ALERTS = Table(
    "daily_aml_alerts",
    """process_date date, customer_id string, alert_type string, transaction_count bigint,
    transaction_amount decimal(15,2), transaction_pattern string, alert_severity string,
    regulatory_reportable boolean, alert_date date, risk_score int, investigation_status string""",
    keys=("process_date", "customer_id", "alert_type"),
    partition_by=("process_date",),
)
REPORTS = Table(
    "regulatory_reports",
    """process_date date, customer_id string, report_type string, transaction_amount decimal(15,2),
    report_date date, due_date date, status string""",
    keys=("process_date", "customer_id", "report_type"),
    partition_by=("process_date",),
)


def get_candidate_transactions(
    transactions: DataFrame, lookups: DataFrame, limits: AmlLimits = AmlLimits()
) -> DataFrame:
    """Return valid, deduplicated transactions that could match a rule, materialized for reuse across all rules."""
    valid, _ = validate(transactions, lookups)
    min_amount = min(
        limits.reporting_threshold, limits.structuring_floor, limits.round_amount
    )
    extra_matches = all_matching_labels(
        {name: F.expr(condition) for name, condition in limits.extra_patterns.items()}
    )
    is_candidate = (F.col("transaction_amount") >= min_amount) | F.col(
        "transaction_type"
    ).isin(*FAN_PATTERNS)
    candidates = valid.filter(is_candidate | (F.size(extra_matches) > 0)).withColumn(
        "extra_patterns", extra_matches
    )
    enriched = flag_lookup_matches(
        candidates, "location_country", codes(lookups, "RISK_COUNTRY"), "risky_country"
    )
    columns = (
        "transaction_timestamp",
        "transaction_amount",
        "transaction_type",
        "counterparty_id",
        "risky_country",
    )
    return materialize(
        deduplicate_by_id(
            enriched,
            "transaction_id",
            "customer_id",
            "process_date",
            *columns,
            "extra_patterns",
        )
    )


def detect_structuring(
    candidates: DataFrame, limits: AmlLimits = AmlLimits()
) -> DataFrame:
    """Detect repeated payments just below the reporting threshold and return them with their trailing window stats."""
    amount = F.col("transaction_amount")
    time_col = "transaction_timestamp"
    near_threshold = candidates.filter(
        (amount >= limits.structuring_floor) & (amount < limits.reporting_threshold)
    )
    hot_keys = find_hot_keys(near_threshold, "customer_id")
    window_length = limits.structuring_hours * HOUR
    windowed = with_trailing_window_stats(
        near_threshold,
        time_col,
        near_threshold,
        time_col,
        hot_keys,
        window_length,
        {"window_amount": amount},
    )
    return windowed.filter(F.col("window_count") >= limits.structuring_count)


def detect_laundering_patterns(
    candidates: DataFrame, limits: AmlLimits = AmlLimits()
) -> DataFrame:
    """Return one row per transaction and matching `transaction_pattern`."""
    hot_keys = find_hot_keys(candidates, "customer_id")
    amount = F.col("transaction_amount")
    txn_type = F.col("transaction_type")
    time_col = "transaction_timestamp"

    transfers = candidates.filter(txn_type.isin(*FAN_PATTERNS))
    group_keys = ["customer_id", "process_date", "transaction_type"]
    counterparty_counts = transfers.groupBy(*group_keys).agg(
        F.count_distinct("counterparty_id").alias("parties")
    )
    fan_groups = counterparty_counts.filter(
        F.col("parties") >= limits.fan_counterparties
    )
    fan_transfers = salted_join(
        transfers, fan_groups, group_keys, hot_keys, "transaction_id", "left_semi"
    )

    large_txns = candidates.filter(amount >= limits.rapid_amount)
    incoming = large_txns.filter(txn_type == "TRANSFER_IN")
    outgoing = large_txns.filter(txn_type == "TRANSFER_OUT")
    rapid_transfers = flag_recent_event(
        outgoing,
        time_col,
        incoming,
        time_col,
        hot_keys,
        limits.rapid_hours * HOUR,
        "rapid",
    ).filter("rapid")

    round_amount_txns = candidates.filter(
        (amount > 0) & (amount % limits.round_amount == 0)
    )
    return union_by_name(
        [
            fan_transfers.withColumn(
                "transaction_pattern", map_lookup(txn_type, FAN_PATTERNS)
            ),
            rapid_transfers.drop("rapid").withColumn(
                "transaction_pattern", F.lit("RAPID_MOVEMENT")
            ),
            round_amount_txns.withColumn("transaction_pattern", F.lit("ROUND_AMOUNT")),
            candidates.withColumn("transaction_pattern", F.explode("extra_patterns")),
        ]
    ).filter(~F.col("transaction_pattern").isin(*limits.disabled_rules))


def build_daily_alerts(
    candidates: DataFrame, profiles: DataFrame, limits: AmlLimits = AmlLimits()
) -> DataFrame:
    """Build one alert per day, customer and alert type. Severity is HIGH for a high-risk customer or country."""
    matches_by_type = {
        "THRESHOLD": candidates.filter(
            F.col("transaction_amount") >= limits.reporting_threshold
        ),
        "STRUCTURING": detect_structuring(candidates, limits),
        "PATTERN": detect_laundering_patterns(candidates, limits),
    }
    pattern_flags = {
        name: F.bool_or(F.col("transaction_pattern") == name)
        for name in (*PATTERNS, *limits.extra_patterns)
    }
    alerts = (
        union_by_name(
            df.withColumn("alert_type", F.lit(alert_type))
            for alert_type, df in matches_by_type.items()
        )
        .filter(~F.col("alert_type").isin(*limits.disabled_rules))
        .groupBy(*ALERTS.keys)
        .agg(
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.max("transaction_amount").alias("transaction_amount"),
            joined(all_matching_labels(pattern_flags)).alias("transaction_pattern"),
            F.bool_or("risky_country").alias("risky_country"),
        )
        .join(profiles.select("customer_id", "risk_rating"), "customer_id", "left")
    )
    is_high_risk = F.col("risky_country") | F.col("risk_rating").eqNullSafe("HIGH")
    rule_points = F.least(
        map_lookup("alert_type", ALERT_TYPE_POINTS) + 2 * F.col("transaction_count"),
        F.lit(MAX_RULE_POINTS),
    )
    derived_columns = {
        "alert_severity": F.when(is_high_risk, "HIGH").otherwise("MEDIUM"),
        "regulatory_reportable": is_high_risk | (F.col("alert_type") == "THRESHOLD"),
        "alert_date": F.date_add("process_date", 1),
        "risk_score": rule_points
        + F.when(is_high_risk, HIGH_SEVERITY_POINTS).otherwise(0),
        "investigation_status": F.lit("OPEN"),
    }
    return ALERTS.conform(alerts.withColumns(derived_columns))


def read_alerts(
    source: Source, period: Period = ALL_DAYS, limits: AmlLimits = AmlLimits()
) -> DataFrame:
    """Compute a period's alerts from the source transactions in that period and the rules' lookback window."""
    in_range = period.with_history(limits.lookback_days).holds_time(
        "transaction_timestamp"
    )
    transactions = source.read("transaction_events").filter(in_range)
    candidates = get_candidate_transactions(
        transactions, source.read("reference_data"), limits
    )
    return build_daily_alerts(
        candidates, source.read("customer_profiles"), limits
    ).filter(period.holds_day("process_date"))


def build_threshold_reports(
    valid_df: DataFrame, limits: AmlLimits = AmlLimits()
) -> DataFrame:
    """Build a threshold transaction report (TTR) for the largest reportable amount per customer and day."""
    report_date = F.date_add("process_date", 1)
    return (
        valid_df.filter(F.col("transaction_amount") >= limits.reporting_threshold)
        .groupBy("process_date", "customer_id")
        .agg(
            F.lit("TTR").alias("report_type"),
            F.max("transaction_amount").alias("transaction_amount"),
            report_date.alias("report_date"),
            F.date_add(report_date, limits.report_due_days).alias("due_date"),
            F.lit("PENDING").alias("status"),
        )
    )


def run_aml_monitoring(
    context: JobContext, period: Period = ALL_DAYS, aml_limits: AmlLimits = AmlLimits()
) -> Report:
    """Apply the AML rules to the period's valid transactions and write alerts and regulatory reports."""
    source = context.source
    warehouse = context.warehouse
    with context.ledger.run(JOB_ID, period) as report:
        _, invalid = validate(
            source.read("transaction_events"), source.read("reference_data")
        )
        stored_alerts, _ = context.together(
            lambda: warehouse.replace_days(
                ALERTS, read_alerts(source, period, aml_limits), period
            ),
            lambda: context.quarantine(
                JOB_ID, invalid, period, "transaction_timestamp"
            ),
        )

        def report_false_positive_rate() -> None:
            if alert_days := [
                day for day in warehouse.stored_days(ALERTS) if day in period
            ]:
                rate = false_positive_rate(
                    source.read("case_management"),
                    "AML",
                    max(alert_days) + timedelta(1),
                )
                report.update(rate.first().asDict())

        threshold_alerts = stored_alerts.filter(F.col("alert_type") == "THRESHOLD")
        context.together(
            lambda: warehouse.append_new(
                REPORTS, build_threshold_reports(threshold_alerts, aml_limits)
            ),
            lambda: report.update(compute_counters(stored_alerts, COUNTERS)),
            report_false_positive_rate,
        )
    return report
