"""Financial-crime job chain.

KYC verification depends on sanctions screening. Suspicious activity report (SAR) generation depends on both AML
monitoring and KYC verification.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from riskloom.compliance import aml, kyc, sar, screening
from riskloom.operators.merge import union_by_name
from riskloom.plans.chain import ChainStep, compute_daily_metrics, run_chain
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period

OUTPUTS = (
    (aml.JOB_ID, aml.ALERTS, aml.COUNTERS),
    (screening.JOB_ID, screening.SCREENING, screening.COUNTERS),
    (kyc.JOB_ID, kyc.STATUS, kyc.COUNTERS),
    (sar.JOB_ID, sar.CANDIDATES, sar.COUNTERS),
)


def run_financial_crime_chain(
    context: JobContext,
    as_of: date,
    period: Period = ALL_DAYS,
    aml_limits: aml.AmlLimits = aml.AmlLimits(),
    kyc_rules: kyc.KycRules = kyc.KycRules(),
    match_score: int = screening.MATCH_SCORE,
) -> Report:
    """Run AML monitoring for the period, and sanctions screening, KYC and SAR generation for the as-of date."""
    day = Period.of_day(as_of)
    run_screening = partial(
        screening.run_sanctions_screening, context, as_of, match_score
    )
    run_kyc = partial(kyc.run_kyc_verification, context, as_of, kyc_rules)
    run_sar = partial(sar.run_sar_generation, context, as_of)
    steps = [
        ChainStep(
            aml.JOB_ID,
            partial(aml.run_aml_monitoring, context, period, aml_limits),
            period,
            deadline_hours=3,
        ),
        ChainStep(screening.JOB_ID, run_screening, day, deadline_hours=2),
        ChainStep(
            kyc.JOB_ID, run_kyc, day, needs=(screening.JOB_ID,), deadline_hours=2.5
        ),
        ChainStep(
            sar.JOB_ID, run_sar, day, needs=(aml.JOB_ID, kyc.JOB_ID), deadline_hours=1
        ),
    ]
    return run_chain(context, "financial_crime_chain", day, steps)


def build_financial_crime_metrics(context: JobContext) -> DataFrame:
    """Return daily counters for each job's output, with the job's latest run status for each day."""
    return context.ledger.with_status(
        union_by_name(
            compute_daily_metrics(job_id, context.warehouse.read(table), counters)
            for job_id, table, counters in OUTPUTS
        )
    )
