"""KYC checks using external document, identity and politically exposed person (PEP) services.

One job writes new requests to an outbox as JSON Lines. An external client calls the services and writes their
responses to `verification_verdicts`, and a second job merges them. This avoids calling a paid service from a Spark
task, which may run more than once, and means a service outage only delays that service's responses.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.compliance import kyc
from riskloom.functions.dates import utc_midnight
from riskloom.functions.grading import first_matching_label, map_lookup
from riskloom.operators.merge import union_by_name
from riskloom.operators.quality import (
    Check,
    filter_valid_rows,
    check_date_order,
    not_null,
    one_of,
    filter_invalid_rows,
)
from riskloom.operators.ranking import last_row_per_group
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table

OUTBOX = "verification_outbox"

# Valid outcomes for each service, and the failure outcomes that any service can return.
VALID_OUTCOMES_BY_SERVICE = {
    "DOCUMENT": ["VERIFIED", "REJECTED", "EXPIRED"],
    "IDENTITY": ["CHECKED"],
    "PEP": ["CLEAR", "HIT"],
}
FAILURE_OUTCOMES = ["ERROR", "TIMEOUT"]
DOCUMENT_DETAIL_COLUMNS = ("verification_date", "expiry_date")
IDENTITY_DETAIL_COLUMNS = (
    "identity_score",
    "address_verified",
    "income_verified",
    "source_of_funds_verified",
)
DETAIL_COLUMNS = DOCUMENT_DETAIL_COLUMNS + IDENTITY_DETAIL_COLUMNS
VERDICT_CHECKS = (
    *not_null("outcome", "received_at"),
    one_of("service", VALID_OUTCOMES_BY_SERVICE),
    Check("request_id", "CODE", "request_id IS NOT NULL", "NOT_REQUESTED"),
    Check("outcome", "ENUM", "array_contains(allowed_outcomes, outcome)"),
    Check(
        "identity_score",
        "RANGE",
        "outcome <> 'CHECKED' OR coalesce(identity_score BETWEEN 0 AND 100, false)",
    ),
    check_date_order("expiry_date", "verification_date"),
)

REQUESTS = Table(
    "verification_requests",
    "request_id string, service string, customer_id string, document_id bigint, subject string, requested_on date",
    keys=("request_id",),
    partition_by=("requested_on",),
)
OUTCOMES = Table(
    "verification_outcomes",
    """request_id string, service string, customer_id string, document_id bigint, check_status string,
    verdict_id bigint, outcome string, received_at timestamp, verification_date date, expiry_date date,
    identity_score int, address_verified boolean, income_verified boolean, source_of_funds_verified boolean""",
    keys=("request_id",),
)
CHECKED_STATUS = replace(kyc.STATUS, name="checked_kyc_status")


def build_verification_requests(documents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a request for each pending document, unscored identity and pending PEP check.

    `request_id` is a hash of the service and payload, so identical requests are sent only once and a changed payload
    produces a new request.
    """

    def build_service_requests(
        service: str, df: DataFrame, *payload_columns: str
    ) -> DataFrame:
        payload = F.to_json(F.struct("customer_id", *payload_columns))
        request_id = F.sha2(F.concat(F.lit(service), payload), 256)
        return df.withColumns(
            {"request_id": request_id, "service": F.lit(service), "subject": payload}
        )

    pending_documents = filter_valid_rows(documents, kyc.CHECKS).filter(
        F.col("verification_status") == "PENDING"
    )
    customer_columns = "customer_name", "entity_type", "home_country"
    requests = [
        build_service_requests(
            "DOCUMENT", pending_documents, "document_id", "document_type", "expiry_date"
        ),
        build_service_requests(
            "IDENTITY", profiles.filter(F.isnull("identity_score")), *customer_columns
        ),
        build_service_requests(
            "PEP",
            profiles.filter(F.col("pep_check_status") == "PENDING"),
            *customer_columns,
        ),
    ]
    return union_by_name(requests).select(
        "request_id", "service", "customer_id", "document_id", "subject"
    )


def _subject_key() -> Column:
    """Build the request/verdict join key: the service plus `document_id` for document checks, else `customer_id`."""
    document_id = F.when(
        F.col("service") == "DOCUMENT", F.col("document_id").cast("string")
    )
    return F.struct(
        "service", document_id.otherwise(F.col("customer_id")).alias("subject")
    )


def match_verdicts_to_requests(verdicts: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each verdict's `request_id` (null if unmatched) and `allowed_outcomes`, as required by `VERDICT_CHECKS`."""
    allowed_outcomes = map_lookup(
        "service",
        {
            service: outcomes + FAILURE_OUTCOMES
            for service, outcomes in VALID_OUTCOMES_BY_SERVICE.items()
        },
    )
    keyed_verdicts = verdicts.withColumns(
        {"about": _subject_key(), "allowed_outcomes": allowed_outcomes}
    )
    keyed_requests = requests.select(_subject_key().alias("about"), "request_id")
    return salted_join(
        keyed_verdicts,
        keyed_requests,
        ["about"],
        find_hot_keys(keyed_verdicts, "about"),
        "verdict_id",
    ).drop("about")


def resolve_request_outcomes(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join each request to its latest valid verdict, preferring successful responses over failures.

    `verdicts` is the output of `match_verdicts_to_requests`. Ties on `received_at` go to the highest `verdict_id`.
    """
    valid_verdicts = filter_valid_rows(verdicts, VERDICT_CHECKS).withColumn(
        "is_answer", ~F.col("outcome").isin(FAILURE_OUTCOMES)
    )
    latest_verdicts = last_row_per_group(
        valid_verdicts, ["request_id"], ["is_answer", "received_at", "verdict_id"]
    )
    status = first_matching_label(
        {"ANSWERED": F.col("is_answer"), "FAILED": ~F.col("is_answer")}, "WAITING"
    )
    outcomes = requests.join(
        latest_verdicts.drop("service", "customer_id", "document_id"),
        "request_id",
        "left",
    )
    return OUTCOMES.conform(outcomes.withColumn("check_status", status))


def apply_verdicts(
    documents: DataFrame, profiles: DataFrame, outcomes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return documents and profiles updated from answered checks. Null verdict fields keep the existing values."""

    def merge_verdicts(
        df: DataFrame, join_key: str, service: str, *detail_columns: str, **aliases: str
    ) -> DataFrame:
        answered = outcomes.filter(
            (F.col("service") == service) & (F.col("check_status") == "ANSWERED")
        )
        column_mapping = dict(zip(detail_columns, detail_columns)) | aliases
        updates = {
            target: F.coalesce(f"verdict.{source}", target)
            for target, source in column_mapping.items()
        }
        joined = df.join(
            answered.select(
                join_key, F.struct("outcome", *DETAIL_COLUMNS).alias("verdict")
            ),
            join_key,
            "left",
        )
        return joined.withColumns(updates).select(*df.columns)

    updated_documents = merge_verdicts(
        documents,
        "document_id",
        "DOCUMENT",
        *DOCUMENT_DETAIL_COLUMNS,
        verification_status="outcome",
    )
    updated_profiles = merge_verdicts(
        profiles, "customer_id", "IDENTITY", *IDENTITY_DETAIL_COLUMNS
    )
    return updated_documents, merge_verdicts(
        updated_profiles, "customer_id", "PEP", pep_check_status="outcome"
    )


def run_check_requests(context: JobContext, as_of: date) -> Report:
    """Write new KYC verification requests to the outbox, partitioned by service."""
    source = context.source
    warehouse = context.warehouse
    day = Period.of_day(as_of)
    with context.ledger.run("kyc_check_requests", day) as report:
        requests = build_verification_requests(
            source.read("customer_documents"), source.read("customer_profiles")
        )
        warehouse.append_new(
            REQUESTS, requests.withColumn("requested_on", F.lit(as_of))
        )
        daily_requests = warehouse.read(REQUESTS, day)
        json_line = F.to_json(
            F.struct("request_id", F.parse_json("subject").alias("subject"))
        )
        writer = (
            daily_requests.select("service", json_line)
            .write.mode("overwrite")
            .partitionBy("service")
        )
        writer.text(f"{warehouse.path}/{OUTBOX}/requested_on={as_of}")
        report.update(compute_counters(daily_requests))
    return report


def run_verdict_merge(
    context: JobContext, as_of: date, kyc_rules: kyc.KycRules = kyc.KycRules()
) -> Report:
    """Merge verdicts received before the as-of date into the open checks and write the resulting KYC status."""
    source = context.source
    warehouse = context.warehouse
    day = Period.of_day(as_of)
    with context.ledger.run("kyc_verdict_merge", day) as report:
        documents = source.read("customer_documents")
        profiles = source.read("customer_profiles")
        requests = materialize(build_verification_requests(documents, profiles))
        is_before_cutoff = F.col("received_at") < utc_midnight(as_of)
        received_verdicts = source.read("verification_verdicts").filter(
            is_before_cutoff | F.isnull("received_at")
        )
        verdicts = match_verdicts_to_requests(received_verdicts, requests)
        warehouse.publish(OUTCOMES, resolve_request_outcomes(requests, verdicts))

        outcomes = warehouse.read(OUTCOMES)
        status = kyc.kyc_status(
            *apply_verdicts(documents, profiles, outcomes), as_of, kyc_rules
        )
        counters = {
            state.lower(): f"count_if(check_status = '{state}')"
            for state in ("WAITING", "FAILED")
        }
        context.together(
            lambda: warehouse.replace_days(CHECKED_STATUS, status, day),
            lambda: context.quarantine(
                "kyc_verdicts",
                filter_invalid_rows(verdicts, VERDICT_CHECKS).drop("allowed_outcomes"),
            ),
            lambda: report.update(compute_counters(outcomes, counters)),
        )
    return report
