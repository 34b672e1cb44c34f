"""Real-time fraud detection: rule-based alerts, velocity checks, pattern analysis and risk scoring."""
