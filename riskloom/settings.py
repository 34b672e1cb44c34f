"""TOML configuration for rules, limits, checks and connections. Omitted settings use their defaults."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Self

from riskloom.compliance.aml import AmlLimits
from riskloom.compliance.kyc import KycRules
from riskloom.compliance.screening import MATCH_SCORE
from riskloom.experience.journey_paths import PATH_WINDOW_DAYS
from riskloom.experience.lexicon import ALERT_SCORE
from riskloom.fraud.detection import DEFAULT_RULES, FraudRule
from riskloom.fraud.error_monitor import ErrorLimits
from riskloom.fraud.prediction_monitor import PredictionLimits
from riskloom.fraud.rate_monitor import RateLimits
from riskloom.monitoring.data_quality import DEFAULT_CHECKS
from riskloom.monitoring.rule_trials import DEFAULT_TRIALS, Trials
from riskloom.operators.quality import Check
from riskloom.sources.connections import Connection


@dataclass(frozen=True)
class Settings:
    """Parsed settings, with one field per TOML section. Sections are passed to jobs by parameter name."""

    fraud_rules: Sequence[FraudRule] = DEFAULT_RULES
    rate_limits: RateLimits = RateLimits()
    error_limits: ErrorLimits = ErrorLimits()
    prediction_limits: PredictionLimits = PredictionLimits()
    aml_limits: AmlLimits = AmlLimits()
    kyc_rules: KycRules = KycRules()
    match_score: int = MATCH_SCORE
    sentiment_alert_score: Decimal = ALERT_SCORE
    path_window_days: int = PATH_WINDOW_DAYS
    trials: Trials = field(default_factory=DEFAULT_TRIALS.copy)
    quality_checks: Mapping[str, Sequence[Check]] = field(
        default_factory=DEFAULT_CHECKS.copy
    )
    connections: Mapping[str, Connection] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> Self:
        parsers = {
            "fraud_rules": lambda rules: [FraudRule(**rule) for rule in rules],
            "rate_limits": lambda limits: RateLimits(**limits),
            "error_limits": lambda limits: ErrorLimits(**limits),
            "prediction_limits": lambda limits: PredictionLimits(**limits),
            "aml_limits": lambda limits: AmlLimits(**limits),
            "kyc_rules": lambda rules: KycRules(**rules),
            "match_score": int,
            "sentiment_alert_score": lambda score: Decimal(str(score)),
            "path_window_days": int,
            "trials": dict,
            "quality_checks": lambda tables: {
                name: [Check(**check) for check in tables[name]] for name in tables
            },
            "connections": lambda tables: {
                name: Connection(**tables[name]) for name in tables
            },
        }
        sections = tomllib.loads(text)
        if unknown := sorted(sections.keys() - parsers.keys()):
            raise ValueError(
                f"unknown settings {unknown}; the sections are {sorted(parsers)}"
            )
        return cls(
            **{name: parsers[name](section) for name, section in sections.items()}
        )
