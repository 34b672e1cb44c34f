"""Command-line interface with one subcommand per job and options derived from each job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from riskloom.compliance import (
    aml,
    external_checks,
    filings,
    kyc,
    sanctions_list,
    sar,
    screening,
    validation,
)
from riskloom.compliance.chain import run_financial_crime_chain
from riskloom.experience import (
    feedback,
    feedback_sources,
    interactions,
    journeys,
    sentiment,
    sessions,
    social,
)
from riskloom.experience.chain import run_experience_chain
from riskloom.experience.journey_sentiment import run_journey_sentiment
from riskloom.experience.text_models import run_sentiment_training, run_topic_training
from riskloom.files import Files
from riskloom.fraud import (
    counters,
    detection,
    detectors,
    distinct_estimates,
    error_monitor,
    features,
    insights,
    landing,
    late_data,
    maintenance,
    models,
    patterns,
    prediction_monitor,
    rate_monitor,
    scoring,
    velocity,
    work_queue,
)
from riskloom.fraud.chain import run_realtime_chain, run_settling
from riskloom.fraud.closed_windows import run_closed_windows
from riskloom.monitoring import data_quality, freshness, rule_trials
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.security import access, authentication, behavior, threat_feed, threats
from riskloom.security.chain import run_security_chain
from riskloom.session import build_session
from riskloom.settings import Settings
from riskloom.sources.tables import Source

JOBS = {
    "realtime-chain": run_realtime_chain,
    "realtime-settling": run_settling,
    "realtime-maintenance": maintenance.run_maintenance,
    "fraud-detection": detection.run_fraud_detection,
    "fraud-rate-monitor": rate_monitor.run_rate_monitor,
    "error-rate-monitor": error_monitor.run_error_monitor,
    "velocity-baselines": velocity.run_baseline_build,
    "velocity-check": velocity.run_velocity_check,
    "velocity-closed-windows": run_closed_windows,
    "velocity-late-correction": late_data.run_late_correction,
    "velocity-counters": counters.run_expiring_counters,
    "distinct-estimates": distinct_estimates.run_distinct_estimates,
    "feature-store": features.run_feature_store,
    "pattern-training": models.run_pattern_training,
    "pattern-analysis": patterns.run_pattern_analysis,
    "prediction-monitor": prediction_monitor.run_prediction_monitor,
    "merchant-links": detectors.run_merchant_links,
    "fraud-rings": detectors.run_fraud_rings,
    "insight-join": insights.run_insight_join,
    "scoring-training": scoring.run_scoring_training,
    "risk-scoring": scoring.run_risk_scoring,
    "queue-claim": work_queue.run_queue_claim,
    "queue-mark": work_queue.run_queue_mark,
    "transaction-landing": landing.run_landing,
    "transaction-compaction": landing.run_compaction,
    "security-chain": run_security_chain,
    "auth-analytics": authentication.run_auth_analytics,
    "access-patterns": access.run_access_patterns,
    "threat-feed": threat_feed.run_threat_feed_ingest,
    "threat-intelligence": threats.run_threat_intelligence,
    "behavior-baselines": behavior.run_baseline_build,
    "behavior-profiles": behavior.run_behavior_profiles,
    "financial-crime-chain": run_financial_crime_chain,
    "transaction-validation": validation.run_validation,
    "aml-monitoring": aml.run_aml_monitoring,
    "sanctions-list": sanctions_list.run_list_merge,
    "sanctions-screening": screening.run_sanctions_screening,
    "party-screening": screening.run_party_screening,
    "kyc-verification": kyc.run_kyc_verification,
    "kyc-check-requests": external_checks.run_check_requests,
    "kyc-verdict-merge": external_checks.run_verdict_merge,
    "sar-generation": sar.run_sar_generation,
    "sar-filings": filings.run_sar_filings,
    "experience-chain": run_experience_chain,
    "customer-interactions": interactions.run_customer_interactions,
    "interaction-sessions": sessions.run_sessions,
    "journey-mapping": journeys.run_journey_mapping,
    "journey-paths": journeys.run_top_paths,
    "journey-sentiment": run_journey_sentiment,
    "feedback-aggregation": feedback.run_feedback_aggregation,
    "feedback-items": feedback_sources.run_feedback_items,
    "social-mentions": social.run_social_ingest,
    "social-sentiment": social.run_social_sentiment,
    "sentiment-analysis": sentiment.run_sentiment_analysis,
    "sentiment-training": run_sentiment_training,
    "topic-training": run_topic_training,
    "data-quality": data_quality.run_quality_report,
    "source-freshness": freshness.run_freshness_check,
    "rule-trials": rule_trials.run_rule_trials,
}


def parse_period(text: str) -> Period:
    start, separator, end = text.partition("..")
    if not separator:
        return Period.of_day(date.fromisoformat(text))
    return Period(
        date.fromisoformat(start) if start else date.min,
        date.fromisoformat(end) if end else date.max,
    )


def parse_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


# Maps each job parameter to its command-line type converter and help text.
OPTIONS = {
    "period": (
        parse_period,
        "the days to process: DAY or FIRST..LAST, where either end may be left out",
    ),
    "as_of": (date.fromisoformat, "the day that the results stand for"),
    "run_time": (parse_time, "the time of the run, in UTC unless it has an offset"),
    "cutoff": (date.fromisoformat, "learn from the days before this one"),
    "model_version": (str, "score with this version instead of the newest"),
    "gap_seconds": (int, "the longest silence within a session"),
    "grace_minutes": (float, "claimed rows younger than this stay pending"),
    "window_minutes": (int, "the length of a window"),
    "target_file_bytes": (int, "the file size to compact towards"),
    "retention_hours": (
        float,
        "how long superseded versions and files stay off the list of expired paths",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters without defaults become required options."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run one job, or one chain of jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder of output tables, models and the ledger",
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "orc", "json"],
            help="of the input",
        )
        subparser.add_argument(
            "--settings", help="a TOML file of rules, limits, checks and connections"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                parse, help_text = OPTIONS[parameter.name]
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    type=parse,
                    help=help_text,
                    required=required,
                    default=argparse.SUPPRESS,
                )
        stream_group = subparser.add_argument_group("for streams")
        stream_group.add_argument(
            "--checkpoint",
            help="the folder of stream checkpoints, if not within the output",
        )
        stream_group.add_argument(
            "--continuous",
            action="store_true",
            help="keep running on the job's trigger",
        )
        stream_group.add_argument(
            "--files-per-batch",
            type=int,
            default=0,
            help="read at most so many files at a time",
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run the selected job, binding CLI options and settings to its parameters by name."""
    settings = (
        Settings.parse(Files(spark).read_text(args.settings))
        if args.settings
        else Settings()
    )
    source = Source(
        spark, args.input, args.format, args.files_per_batch, settings.connections
    )
    context = JobContext(spark, source, args.output, args.checkpoint, args.continuous)
    job, options = JOBS[args.job], vars(settings) | vars(args)
    return job(
        context,
        **{
            name: options[name]
            for name in inspect.signature(job).parameters
            if name in options
        },
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its report as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    with build_session(f"riskloom {args.job}") as spark:
        print(json.dumps(run_job(spark, args), default=str))
