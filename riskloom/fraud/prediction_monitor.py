"""Monitor the pattern job's stored predictions for low daily accuracy and score drift."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.fraud.detection import ALERT_SCORE
from riskloom.fraud.features import read_features
from riskloom.fraud.model_monitors import DRIFT_LIMIT
from riskloom.fraud.models import ACCURACY_LIMIT
from riskloom.fraud.patterns import PREDICTIONS
from riskloom.functions.arithmetic import share_of
from riskloom.operators.drift import bin_counts, bin_index, decile_edges, psi
from riskloom.operators.skew import (
    transform_with_skew_split,
    find_hot_keys,
    repartition_by_row_count,
)
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table
from riskloom.streaming.batches import read_current_rows

JOB_ID = "pattern_prediction_monitor"
SCORE_COLUMN = "fraud_probability"
COUNTERS = {
    "accuracy_breaches": "count_if(accuracy_breach)",
    "drifted_days": "count_if(is_drifted)",
}


@dataclass(frozen=True)
class PredictionLimits:
    """Fraud classification threshold, minimum accuracy and maximum population stability index (PSI)."""

    fraud_score: float = ALERT_SCORE
    accuracy: float = ACCURACY_LIMIT
    drift: float = DRIFT_LIMIT


QUALITY = Table(
    "pattern_prediction_quality",
    """prediction_date date, prediction_count bigint, fraud_count bigint, true_positives bigint,
    false_positives bigint, accuracy double, accuracy_breach boolean, bin_counts array<bigint>,
    fraud_bin_counts array<bigint>, psi double, is_drifted boolean""",
    keys=("prediction_date",),
)


def with_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `label` column, defaulting to false. Only positive labels are joined, as they are rare."""
    join_keys = list(PREDICTIONS.keys)
    row_count = predictions.count()
    positive_labels = repartition_by_row_count(
        labels.filter("label").select(*join_keys, "label"), row_count, *join_keys
    )
    return (
        repartition_by_row_count(predictions, row_count, *join_keys)
        .join(positive_labels, join_keys, "left")
        .fillna({"label": False})
    )


def compute_daily_quality(
    labelled_predictions: DataFrame,
    baseline: DataFrame,
    limits: PredictionLimits = PredictionLimits(),
) -> DataFrame:
    """Compute daily accuracy and score drift over the baseline deciles. Bin counts and PSI are null without a baseline."""
    baseline_scores = baseline.select(SCORE_COLUMN)
    score_counts = materialize(
        transform_with_skew_split(
            baseline_scores,
            find_hot_keys(baseline_scores, SCORE_COLUMN),
            lambda df, _: df.groupBy(SCORE_COLUMN).count(),
        )
    )
    bin_edges = decile_edges(score_counts, SCORE_COLUMN)
    score_bin = bin_index(SCORE_COLUMN, F.lit(bin_edges).cast("array<double>"))
    has_baseline = F.lit(bin_edges is not None)
    (baseline_bin_counts,) = (
        score_counts.withColumn("bin", score_bin)
        .agg(bin_counts(F.col("count")))
        .first()
    )

    predicted_fraud = F.col(SCORE_COLUMN) >= limits.fraud_score
    label = F.col("label")
    grouped_by_day = labelled_predictions.withColumn("bin", score_bin).groupBy(
        "prediction_date"
    )
    daily_metrics = grouped_by_day.agg(
        F.count("*").alias("prediction_count"),
        F.count_if(label).alias("fraud_count"),
        F.count_if(predicted_fraud & label).alias("true_positives"),
        F.count_if(predicted_fraud & ~label).alias("false_positives"),
        share_of(predicted_fraud == label).alias("accuracy"),
        F.when(has_baseline, bin_counts(F.lit(1))).alias("bin_counts"),
        F.when(has_baseline, bin_counts(label.cast("int"))).alias("fraud_bin_counts"),
    ).withColumn("psi", psi(F.col("bin_counts"), F.lit(baseline_bin_counts)))
    breach_flags = {
        "accuracy_breach": F.col("accuracy") < limits.accuracy,
        "is_drifted": (F.col("psi") > limits.drift).eqNullSafe(True),
    }
    return QUALITY.conform(daily_metrics.withColumns(breach_flags))


def run_prediction_monitor(
    context: JobContext,
    cutoff: date,
    period: Period = ALL_DAYS,
    prediction_limits: PredictionLimits = PredictionLimits(),
) -> Report:
    """Evaluate the period's stored predictions against confirmed fraud labels and baseline scores before `cutoff`."""
    warehouse = context.warehouse
    with context.ledger.run(JOB_ID, period) as report:
        labels = read_features(context.source, period).withColumnRenamed(
            "feature_date", "prediction_date"
        )
        labelled_predictions = with_labels(
            read_current_rows(warehouse, PREDICTIONS, period), labels
        )
        baseline = read_current_rows(
            warehouse, PREDICTIONS, Period(first=cutoff).earlier() or ()
        )
        warehouse.upsert(
            QUALITY,
            compute_daily_quality(labelled_predictions, baseline, prediction_limits),
        )
        report.update(
            compute_counters(
                warehouse.read(QUALITY).filter(period.holds_day("prediction_date")),
                COUNTERS,
            )
        )
    return report
