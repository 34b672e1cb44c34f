"""Tests for the CLI, the settings file and checkpoint directory configuration."""

import inspect
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom import cli
from riskloom.compliance import kyc, screening
from riskloom.plans.context import JobContext
from riskloom.plans.period import Period
from riskloom.scratch import materialize, get_checkpoint_dir
from riskloom.settings import Settings
from tests.support import utc_datetime, values

EXAMPLE_SETTINGS = str(Path(__file__).parents[1] / "settings.example.toml")


def run(context: JobContext, *arguments: str) -> dict:
    path_args = "--input", context.source.path, "--output", context.warehouse.path
    return cli.run_job(
        context.spark, cli.build_parser().parse_args([*arguments, *path_args])
    )


def test_every_job_parameter_is_an_option_or_a_setting():
    known_params = {"context", *cli.OPTIONS, *vars(Settings())}
    assert all(
        inspect.signature(job).parameters.keys() <= known_params
        for job in cli.JOBS.values()
    )


def test_parses_periods_and_timestamps():
    day = date(2024, 1, 2)
    assert cli.parse_period("2024-01-02") == Period(day, day)
    assert cli.parse_period("..2024-01-02") == Period(last=day)
    assert (
        cli.parse_time("2024-01-02T11:00+11:00")
        == cli.parse_time("2024-01-02")
        == utc_datetime("2024-01-02")
    )


@pytest.mark.parametrize(
    "arguments",
    [["kyc-verification"], ["auth-analytics", "--period", "2024-01-02..2024-01-01"]],
)
def test_rejects_missing_date_or_invalid_period(context_of, arguments):
    with pytest.raises(SystemExit):
        run(context_of(), *arguments)


def test_settings_apply_to_screening_verification_and_sentiment_jobs(context_of):
    lexicon = [
        {"kind": "WORD", "code": "good", "polarity": 1},
        {"kind": "WORD", "code": "bad", "polarity": -1},
    ]
    message = {
        "event_id": 1,
        "customer_id": "ann",
        "event_timestamp": utc_datetime("2024-01-02"),
    }
    context = context_of(
        customer_profiles=[
            {"customer_id": "ann", "customer_name": "Abcde", "identity_score": 50}
        ],
        sanctions_lists=[{"list_id": 1, "entity_name": "Abcdx", "list_source": "UN"}],
        interaction_events=[{**message, "message_content": "good bad bad"}],
        reference_data=lexicon,
    )
    for job in "sanctions-screening", "kyc-verification", "rule-trials":
        report = run(
            context, job, "--settings", EXAMPLE_SETTINGS, "--as-of", "2024-01-03"
        )
    assert report == {"records_processed": 2, "added": 0, "removed": 1}
    assert values(context.warehouse.read(screening.ALERTS), "match_score") == [(80,)]
    assert values(context.warehouse.read(kyc.STATUS), "completeness_score") == [(33,)]

    sentiment_args = "sentiment-analysis", "--period", "2024-01-02"
    assert (
        run(context, *sentiment_args, "--settings", EXAMPLE_SETTINGS)[
            "negative_sentiment_alerts"
        ]
        == 0
    )
    assert run(context, *sentiment_args)["negative_sentiment_alerts"] == 1


def test_rejects_unknown_settings_section():
    with pytest.raises(ValueError, match="aml_limit"):
        Settings.parse("[aml_limit]")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=cluster_sc, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_sc, conf={}))
