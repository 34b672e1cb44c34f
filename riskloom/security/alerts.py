"""Alert table shared by the access, threat and behaviour jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sinks.warehouse import Table

# `subject` distinguishes otherwise identical alerts, such as one user's escalations in two resource categories.
ALERTS = Table(
    "security_alerts",
    """alert_type string, alert_date date, source_job string, customer_id string, threat_category string,
    severity_level string, risk_score int, recommended_action string, subject string""",
    keys=("alert_date", "alert_type", "customer_id", "threat_category", "subject"),
    partition_by=("alert_date",),
)


def build_alerts(
    findings: DataFrame, alert_type: str, source_job: str, **alert_columns: Column
) -> DataFrame:
    """Build one alert per finding, dated the day after its `process_date`. Unspecified columns are null."""
    column_exprs = {
        "alert_type": F.lit(alert_type),
        "alert_date": F.date_add("process_date", 1),
        "source_job": F.lit(source_job),
        **alert_columns,
    }
    return ALERTS.conform(
        findings.select(
            *(
                column_exprs.get(name, F.lit(None)).alias(name)
                for name in ALERTS.schema.names
            )
        )
    )
