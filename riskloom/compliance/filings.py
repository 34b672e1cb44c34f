"""Suspicious activity report (SAR) filing: export XML for the regulator and record outcomes in case management."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.compliance.sar import PACKAGES
from riskloom.functions.arithmetic import zero_if_null
from riskloom.operators.merge import anti_join
from riskloom.operators.quality import deduplicate_by_id
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.sinks.warehouse import Table
from riskloom.sources.schemas import SCHEMAS

JOB_ID = "sar_regulator_filings"
EXPORT_FOLDER = "sar_filing_exports"

# Matches characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = (
    r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)

FILINGS = Table(
    "sar_filings",
    """case_id bigint, filing_id string, customer_id string, sar_type string, filed_on date, regulatory_deadline date,
    filing_status string, transaction_count bigint, transaction_total decimal(25,2), filing_xml string""",
    keys=("case_id",),
    partition_by=("filed_on",),
)
CASES = Table(
    "case_management",
    f"{SCHEMAS['case_management']}, filing_id string, filing_status string, filed_on date",
    keys=("case_id",),
)


def summarize_flagged_transactions(
    cases: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the count, total absolute amount and time range of each case's distinct flagged transactions."""
    flagged_ids = cases.select(
        "case_id",
        F.explode(F.array_distinct("flags.transaction_id")).alias("transaction_id"),
    )
    flagged_txns = transactions.join(flagged_ids, "transaction_id", "left_semi")
    return (
        flagged_ids.join(
            deduplicate_by_id(
                flagged_txns,
                "transaction_id",
                "transaction_amount",
                "transaction_timestamp",
            ),
            "transaction_id",
        )
        .groupBy("case_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(F.abs("transaction_amount")).alias("transaction_total"),
            F.min("transaction_timestamp").alias("first_transaction"),
            F.max("transaction_timestamp").alias("last_transaction"),
        )
    )


def _xml_element(**children: Column) -> Column:
    """Build a struct that serializes to an XML element. Names with a leading underscore become attributes."""
    return F.struct(*(value.alias(name) for name, value in children.items()))


def _sanitize_xml_text(column: str) -> Column:
    return F.regexp_replace(column, _INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")


def render_filings(
    packages: DataFrame,
    cases: DataFrame,
    transactions: DataFrame,
    profiles: DataFrame,
    filed_on: date,
) -> DataFrame:
    """Build one filing per SAR package, each with a single-line XML document."""
    transaction_summary = summarize_flagged_transactions(
        cases.join(packages, "case_id", "left_semi"), transactions
    )
    subjects = profiles.select(
        "customer_id", "customer_name", "entity_type", "home_country"
    )
    derived_columns = {
        "filing_id": F.concat_ws("-", F.lit(f"SAR-{filed_on:%Y%m%d}"), "case_id"),
        "filed_on": F.lit(filed_on),
        "filing_status": F.when(
            F.col("regulatory_deadline") < filed_on, "FILED_LATE"
        ).otherwise("FILED"),
        "transaction_count": zero_if_null("transaction_count"),
        "transaction_total": zero_if_null("transaction_total"),
        "content": F.from_json(
            "package_content", "priority string, documentation array<string>"
        ),
    }
    filings = (
        salted_join(
            packages,
            subjects,
            ["customer_id"],
            find_hot_keys(packages, "customer_id"),
            "case_id",
        )
        .join(transaction_summary, "case_id", "left")
        .withColumns(derived_columns)
    )
    root_element = _xml_element(
        _id=F.col("filing_id"),
        _filedOn=F.col("filed_on"),
        Case=_xml_element(
            _id=F.col("case_id"),
            ActivityType=_sanitize_xml_text("sar_type"),
            Priority=F.col("content.priority"),
            Deadline=F.col("regulatory_deadline"),
        ),
        Subject=_xml_element(
            _id=_sanitize_xml_text("customer_id"),
            Name=_sanitize_xml_text("customer_name"),
            EntityType=_sanitize_xml_text("entity_type"),
            Country=_sanitize_xml_text("home_country"),
        ),
        Transactions=_xml_element(
            Count=F.col("transaction_count"),
            Total=F.col("transaction_total"),
            First=F.col("first_transaction"),
            Last=F.col("last_transaction"),
        ),
        Documents=_xml_element(Document=F.col("content.documentation")),
    )
    xml = F.to_xml(root_element, {"rowTag": "SuspiciousActivityReport", "indent": ""})
    single_line_xml = F.replace(F.rtrim(xml, F.lit("\n")), F.lit("\n"), F.lit("&#10;"))
    return FILINGS.conform(filings.withColumn("filing_xml", single_line_xml))


def with_filing_outcome(cases: DataFrame, filings: DataFrame) -> DataFrame:
    """Left-join filing outcomes to cases. Filing counts as case activity, so it can advance `last_activity_date`."""
    outcomes = filings.select("case_id", "filing_id", "filing_status", "filed_on")
    last_activity_date = F.greatest("last_activity_date", "filed_on")
    return cases.join(outcomes, "case_id", "left").withColumn(
        "last_activity_date", last_activity_date
    )


def run_sar_filings(context: JobContext, as_of: date) -> Report:
    """Render unfiled SAR packages as XML, export the day's filings and update cases with the filing outcome."""
    source = context.source
    warehouse = context.warehouse
    day = Period.of_day(as_of)
    with context.ledger.run(JOB_ID, day) as report:
        cases = source.read("case_management")
        transactions = source.read("transaction_events")
        unfiled_packages = anti_join(
            warehouse.read(PACKAGES, day.with_history()),
            warehouse.read(FILINGS),
            FILINGS.keys,
        )
        new_filings = render_filings(
            unfiled_packages,
            cases,
            transactions,
            source.read("customer_profiles"),
            as_of,
        )
        warehouse.append_new(FILINGS, new_filings)
        daily_filings = warehouse.read(FILINGS, day)
        writer = daily_filings.select("filing_xml").write.mode("overwrite")
        context.together(
            lambda: writer.text(f"{warehouse.path}/{EXPORT_FOLDER}/filed_on={as_of}"),
            lambda: warehouse.publish(
                CASES, with_filing_outcome(cases, warehouse.read(FILINGS))
            ),
            lambda: report.update(
                compute_counters(
                    daily_filings,
                    {"filed_late": "count_if(filing_status = 'FILED_LATE')"},
                )
            ),
        )
    return report
