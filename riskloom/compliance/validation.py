"""Transaction validation: null, range and currency checks that run before the anti-money-laundering rules."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quality import (
    Check,
    filter_valid_rows,
    in_range,
    not_null,
    filter_invalid_rows,
)
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.sinks.warehouse import Table, Warehouse
from riskloom.sources.lookups import codes, flag_lookup_matches
from riskloom.sources.schemas import SCHEMAS, required_columns

JOB_ID = "transaction_validation"

VALID = Table(
    "valid_transactions",
    f"{SCHEMAS['transaction_events']}, deliveries bigint, process_date date",
    keys=("transaction_id",),
    partition_by=("process_date",),
)
QUARANTINED = replace(
    VALID,
    name=f"quarantine/{JOB_ID}",
    columns=f"{VALID.columns}, dq_errors array<string>",
)


def transaction_checks() -> tuple[Check, ...]:
    """Return the data quality checks for transactions. Refunds are negative, so they fail the amount check."""
    return (
        in_range("transaction_amount", 0, 999_999_999, "AMOUNT_RANGE"),
        Check("currency", "CODE", "known_currency", "CURRENCY"),
        Check("customer_id", "NOT_NULL", "customer_id IS NOT NULL", "NULL_CUSTOMER"),
        *not_null(*required_columns("transaction_events")),
    )


def validate(
    transactions: DataFrame, lookups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `process_date` and split transactions into valid rows and invalid rows with their `dq_errors`."""
    dated_df = transactions.withColumn(
        "process_date", F.to_date("transaction_timestamp")
    )
    flagged_df = flag_lookup_matches(
        dated_df, "currency", codes(lookups, "CURRENCY"), "known_currency"
    )
    checks = transaction_checks()
    return filter_valid_rows(flagged_df, checks).drop(
        "known_currency"
    ), filter_invalid_rows(flagged_df, checks).drop("known_currency")


def read_validation_results(
    warehouse: Warehouse, period: Period = ALL_DAYS
) -> DataFrame:
    """Read the valid and quarantined transactions, with the checks that each one failed."""
    valid_df = warehouse.read(VALID, period).withColumn(
        "dq_errors", F.array().cast("array<string>")
    )
    results_df = valid_df.unionByName(warehouse.read(QUARANTINED, period))
    return results_df.select(
        "transaction_id",
        "deliveries",
        "dq_errors",
        (F.size("dq_errors") == 0).alias("is_valid"),
    )


def run_validation(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Write the period's deduplicated transactions to the valid and quarantine tables, and count failures per check."""
    source = context.source
    warehouse = context.warehouse
    timestamp_col = "transaction_timestamp"

    def deduplicate_and_write(table: Table, df: DataFrame) -> DataFrame:
        deduplicated_df = df.groupBy(*df.columns).agg(F.count("*").alias("deliveries"))
        return warehouse.replace_days(
            table,
            deduplicated_df.withColumn("process_date", period.day_of(timestamp_col)),
            period,
        )

    with context.ledger.run(JOB_ID, period) as report:
        source.verify_types("transaction_events")
        transactions = source.read("transaction_events").filter(
            period.holds_time(timestamp_col) | F.isnull(timestamp_col)
        )
        valid_df, invalid_df = validate(transactions, source.read("reference_data"))
        context.together(
            lambda: deduplicate_and_write(VALID, valid_df),
            lambda: deduplicate_and_write(QUARANTINED, invalid_df),
        )
        failure_counters = {
            c.reason: f"count_if(array_contains(dq_errors, '{c.reason}'))"
            for c in transaction_checks()
        }
        report.update(
            compute_counters(
                read_validation_results(warehouse, period),
                {"quarantined": "count_if(NOT is_valid)", **failure_counters},
            )
        )
    return report
