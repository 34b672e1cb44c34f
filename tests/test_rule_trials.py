"""Compare rule trials with reference SQL that has the same rule and threshold changes applied."""

import json
from datetime import timedelta

import pytest

from riskloom import plain_sql
from riskloom.monitoring import rule_trials
from riskloom.plans.defaults import AS_OF
from tests.awkward import generate_edge_case_tables
from tests.support import connect_duckdb, values

# Trial name -> (reference SQL statement for its findings, key columns, filter condition, SQL text replacements).
RULE_VARIANTS = {
    "AML_RULES": (
        "aml_monitoring_daily",
        "process_date::TEXT, customer_id, alert_type",
        "true",
        {" 10000": " 8000", "% 1000 = 0": "% 1000 = -1"},
    ),
    "KYC_RULES": (
        "kyc_alerts",
        "customer_id",
        "true",
        {"2024-03-13": "2024-04-12", ">= 80": ">= 60"},
    ),
    "MATCH_THRESHOLD": (
        "sanctions_screening_daily",
        "customer_id",
        "requires_manual_review",
        {">= 85": ">= 80"},
    ),
    "SENTIMENT_THRESHOLD": (
        "sentiment_analysis_daily",
        "process_date::TEXT, customer_id, channel",
        "alert_threshold_met",
        {"<= -0.3": "<= -0.5"},
    ),
    "PATH_WINDOW": (
        "journey_top_paths",
        "process_date::TEXT, journey_type, path",
        "true",
        {"- 29": "- 13"},
    ),
}


def test_added_and_removed_findings_match_modified_reference_sql(context_of):
    context_of(**generate_edge_case_tables())
    # Synthetic customer with a name match score of 80 against a sanctions entry and a passport expiring in 45 days.
    verification_flags = dict.fromkeys(
        ["address_verified", "income_verified", "source_of_funds_verified"], True
    )
    passport = {
        "document_type": "PASSPORT",
        "verification_status": "VERIFIED",
        "expiry_date": AS_OF + timedelta(45),
    }
    context = context_of(
        customer_profiles=[
            {
                "customer_id": "near",
                "customer_name": "Vwxyz",
                "identity_score": 90,
                **verification_flags,
            }
        ],
        customer_documents=[{"document_id": -1, "customer_id": "near", **passport}],
        sanctions_lists=[{"list_id": -1, "entity_name": "Vwxyq", "list_source": "UN"}],
    )
    conn = connect_duckdb(context.source.path)
    rule_trials.run_rule_trials(context, AS_OF)
    impact_by_trial = {
        row[0]: row[1:] for row in values(context.warehouse.read(rule_trials.IMPACT))
    }
    change_rows = values(context.warehouse.read(rule_trials.CHANGES))

    for trial, (
        statement_name,
        key_columns,
        condition,
        replacements,
    ) in RULE_VARIANTS.items():
        baseline_sql = trial_sql = (
            f"SELECT {key_columns} FROM ({plain_sql.build_statement(statement_name)}) WHERE {condition}"
        )
        for old, new in replacements.items():
            assert old in trial_sql
            trial_sql = trial_sql.replace(old, new)
        before, after = (
            set(conn.sql(statement).fetchall())
            for statement in (baseline_sql, trial_sql)
        )
        assert before != after and impact_by_trial[trial] == (
            len(before),
            len(after),
            len(after - before),
            len(before - after),
        )
        actual = {
            (change, *json.loads(finding).values())
            for row_trial, change, finding in change_rows
            if row_trial == trial
        }
        assert actual == {
            ("ADDED" if row in after else "REMOVED", *row) for row in before ^ after
        }
    assert context.warehouse.files.children(context.warehouse.path) == [
        "job_ledger",
        rule_trials.CHANGES.name,
        rule_trials.IMPACT.name,
    ]


def test_rule_trial_rejects_unknown_setting(context_of):
    with pytest.raises(ValueError, match="match_score"):
        rule_trials.run_rule_trials(context_of(), AS_OF, {"TYPO": {"match_scroe": 80}})
