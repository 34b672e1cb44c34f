"""Backtest rule and threshold changes on the full dataset before they go live.

A trial overrides one settings section. The findings that depend on that section are computed with and without the
override, using the daily jobs' code, and compared by key. No live table is modified.
"""

from collections.abc import Callable, Mapping
from dataclasses import is_dataclass, replace
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.compliance import aml, kyc, sanctions_list, screening
from riskloom.experience import journey_paths, lexicon, sentiment
from riskloom.operators.merge import union_by_name
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table
from riskloom.sources.tables import Source

JOB_ID = "rule_change_impact"

# Maps each trial name to one settings section and its new value or field overrides.
Trials = Mapping[str, Mapping[str, object]]

# Takes a section's value and returns the keys of the resulting findings.
FindingsFunction = Callable[[object], DataFrame]

DEFAULT_TRIALS = {
    "AML_RULES": {
        "aml_limits": {"reporting_threshold": 8_000, "disabled_rules": ["ROUND_AMOUNT"]}
    },
    "KYC_RULES": {"kyc_rules": {"notice_days": 60, "alert_score": 60}},
    "MATCH_THRESHOLD": {"match_score": 80},
    "SENTIMENT_THRESHOLD": {"sentiment_alert_score": -0.5},
    "PATH_WINDOW": {"path_window_days": 14},
}

CHANGES = Table("rule_trial_changes", "trial string, change string, finding string")
IMPACT = Table(
    "rule_trial_impact",
    "trial string, current_count bigint, trial_count bigint, added_count bigint, removed_count bigint",
    keys=("trial",),
)


def _aml_alert_findings(source: Source, _as_of: date) -> FindingsFunction:
    return lambda limits: aml.read_alerts(source, limits=limits).select(
        *aml.ALERTS.keys
    )


def _kyc_alert_findings(source: Source, as_of: date) -> FindingsFunction:
    get_status = partial(
        kyc.kyc_status,
        source.read("customer_documents"),
        source.read("customer_profiles"),
        as_of,
    )
    return lambda rules: kyc.build_review_alerts(get_status(rules), rules).select(
        "customer_id"
    )


def _sanctions_review_findings(source: Source, as_of: date) -> FindingsFunction:
    customers = screening.with_normalized_name(
        source.read("customer_profiles"), "customer_name"
    )
    screen = partial(
        screening.screen_customers,
        customers,
        materialize(sanctions_list.read_merged_list(source)),
        as_of,
    )
    return lambda score: screening.review_alerts(screen(score)).select("customer_id")


def _sentiment_alert_findings(source: Source, _as_of: date) -> FindingsFunction:
    messages = materialize(
        sentiment.score_messages(
            source.read("interaction_events"), source.read("reference_data")
        )
    )
    analyse = partial(sentiment.daily_sentiment, messages)
    return (
        lambda score: analyse(score)
        .filter("alert_threshold_met")
        .select(*sentiment.ANALYSIS.keys)
    )


def _top_path_findings(source: Source, _as_of: date) -> FindingsFunction:
    legs = materialize(
        journey_paths.build_journey_legs(source.read("interaction_events"))
    )
    return lambda days: journey_paths.get_top_paths(legs, days).select(
        "process_date", "journey_type", "path"
    )


# Each factory prepares the inputs that do not depend on its section once, for both the baseline and the trial.
FINDINGS_BY_SETTING = {
    "aml_limits": _aml_alert_findings,
    "kyc_rules": _kyc_alert_findings,
    "match_score": _sanctions_review_findings,
    "sentiment_alert_score": _sentiment_alert_findings,
    "path_window_days": _top_path_findings,
}


def compare_findings(baseline: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return each key in either input as a JSON `finding`, flagging its presence `before` and `after` the change."""
    combined = union_by_name(
        [
            baseline.withColumn("side", F.lit(False)),
            proposed.withColumn("side", F.lit(True)),
        ]
    )
    comparison = combined.groupBy(*baseline.columns).agg(
        (~F.min("side")).alias("before"), F.max("side").alias("after")
    )
    return comparison.select(
        F.to_json(F.struct(*baseline.columns)).alias("finding"), "before", "after"
    )


def run_rule_trials(
    context: JobContext,
    as_of: date,
    trials: Trials = DEFAULT_TRIALS,
    aml_limits: aml.AmlLimits = aml.AmlLimits(),
    kyc_rules: kyc.KycRules = kyc.KycRules(),
    match_score: int = screening.MATCH_SCORE,
    sentiment_alert_score: Decimal = lexicon.ALERT_SCORE,
    path_window_days: int = journey_paths.PATH_WINDOW_DAYS,
) -> Report:
    """Count and publish the findings that each trial would add or remove compared with the current settings."""
    settings = dict(
        zip(
            FINDINGS_BY_SETTING,
            (
                aml_limits,
                kyc_rules,
                match_score,
                sentiment_alert_score,
                path_window_days,
            ),
        )
    )
    if not trials or any(
        len(trial) != 1 or not trial.keys() <= settings.keys()
        for trial in trials.values()
    ):
        raise ValueError(
            f"give one or more trials, each of which changes exactly one of {', '.join(settings)}"
        )
    before = F.col("before")
    after = F.col("after")
    warehouse = context.warehouse

    def run_trial(name: str) -> tuple[DataFrame, DataFrame]:
        ((section, override),) = trials[name].items()
        get_findings = FINDINGS_BY_SETTING[section](context.source, as_of)
        baseline = settings[section]
        proposed = (
            replace(baseline, **override)
            if is_dataclass(baseline)
            else type(baseline)(str(override))
        )
        comparison = materialize(
            compare_findings(get_findings(baseline), get_findings(proposed))
        )
        counts = (
            F.count_if(condition) for condition in (before, after, ~before, ~after)
        )
        diff = comparison.filter(before != after).withColumn(
            "change", F.when(after, "ADDED").otherwise("REMOVED")
        )
        return comparison.agg(F.lit(name), *counts).toDF(
            *IMPACT.schema.names
        ), diff.withColumn("trial", F.lit(name))

    with context.ledger.run(JOB_ID) as report:
        impacts, changes = zip(
            *context.together(*(partial(run_trial, name) for name in trials))
        )
        warehouse.publish(CHANGES, union_by_name(changes))
        warehouse.publish(IMPACT, union_by_name(impacts))
        report.update(
            compute_counters(
                warehouse.read(IMPACT),
                {"added": "sum(added_count)", "removed": "sum(removed_count)"},
            )
        )
    return report
