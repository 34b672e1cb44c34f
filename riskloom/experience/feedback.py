"""Feedback aggregation: satisfaction, net promoter score (NPS), sentiment and themes from survey responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.experience import lexicon
from riskloom.functions.arithmetic import (
    zero_if_null,
    percentage,
    rounded_mean,
    rounded_ratio,
    classify_trend,
)
from riskloom.functions.dates import preceding_days_window
from riskloom.functions.grading import first_matching_label
from riskloom.functions.text import joined, explode_delimited
from riskloom.operators.quality import (
    filter_valid_rows,
    in_range,
    length_in_range,
    not_null,
    filter_invalid_rows,
)
from riskloom.operators.ranking import most_frequent_per_group
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table
from riskloom.sources.lookups import categorize, codes

JOB_ID = "feedback_aggregation_daily"
MAX_RESPONSE_LENGTH = 2000
CHECKS = (
    *not_null("customer_id", "survey_id", "submission_date"),
    in_range("response_value", 1, 10),
    length_in_range("response_text", 0, MAX_RESPONSE_LENGTH),
)
COUNTERS = {"feedback_volume": "sum(response_count)"}

PROMOTER_FROM, DETRACTOR_UP_TO = 9, 6
SATISFACTION_THRESHOLDS = {"HIGH": 8, "MEDIUM": 6}
TOP_THEMES = 3
TREND_DAYS = 7

SUMMARY = Table(
    "daily_feedback_summary",
    """process_date date, survey_type string, customer_segment string, response_count bigint,
    avg_satisfaction_score decimal(4,2), nps_score decimal(5,2), positive_count bigint, neutral_count bigint,
    negative_count bigint, key_themes string, improvement_areas string, sentiment_breakdown string""",
    keys=("process_date", "survey_type", "customer_segment"),
    partition_by=("process_date",),
)
ALERTS = Table(
    "feedback_alerts",
    """alert_date date, survey_type string, customer_segment string, alert_type string, severity string,
    nps_score decimal(5,2), satisfaction_score decimal(4,2), response_volume bigint, key_issues string""",
    keys=("alert_date", "survey_type", "customer_segment"),
    partition_by=("alert_date",),
)
SEGMENTS = Table(
    "customer_feedback_segments",
    """customer_id string, segment_date date, feedback_frequency bigint, avg_nps decimal(3,2),
    satisfaction_level string, engagement_score decimal(20,2)""",
    keys=("customer_id", "segment_date"),
    partition_by=("segment_date",),
)
TRENDS = Table(
    "feedback_trends",
    """trend_date date, topic_category string, mention_count bigint, sentiment_score double, impact_score double,
    trend_direction string""",
    keys=("trend_date", "topic_category"),
)
DASHBOARD = Table(
    "feedback_dashboard_metrics",
    """metric_date date, total_responses bigint, unique_respondents bigint, active_surveys bigint,
    response_rate decimal(18,2), nps_score decimal(5,2), avg_satisfaction decimal(4,2),
    negative_feedback_pct decimal(5,2), top_issues string""",
    keys=("metric_date",),
)


def _nps_contribution() -> Column:
    """Return 1 for a promoter, -1 for a detractor and 0 otherwise."""
    rating = F.col("response_value")
    return (
        F.when(rating >= PROMOTER_FROM, 1)
        .when(rating <= DETRACTOR_UP_TO, -1)
        .otherwise(0)
    )


def get_valid_responses(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the responses that pass validation, with `process_date` and `survey_type` added."""
    valid_responses = filter_valid_rows(responses, CHECKS).withColumn(
        "process_date", F.to_date("submission_date")
    )
    return categorize(
        valid_responses, "survey_id", codes(lookups, "SURVEY"), "survey_type", "UNKNOWN"
    )


def build_daily_summary(
    responses: DataFrame, profiles: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Aggregate scores, sentiment and top themes by day, survey type and customer segment."""
    segments = profiles.select("customer_id", "customer_segment")
    hot_keys = find_hot_keys(responses, "customer_id")
    enriched_responses = (
        salted_join(
            get_valid_responses(responses, lookups),
            segments,
            ["customer_id"],
            hot_keys,
            "response_id",
        )
        .fillna({"customer_segment": "UNKNOWN"})
        .select("response_id", *SUMMARY.keys, "response_value", "response_text")
    )
    # Count each response under each of its topics and under an extra null topic, whose row holds the group totals.
    net_sentiment = lexicon.net_hits()
    rating_count = F.count("response_value")
    topic_metrics = (
        lexicon.with_lexicon_hits(enriched_responses, "response_text", lookups)
        .withColumn(
            "topic", F.explode(F.array_append("topics", F.lit(None).cast("string")))
        )
        .groupBy(*SUMMARY.keys, "topic")
        .agg(
            F.count("*").alias("response_count"),
            rounded_mean("response_value", 2).alias("avg_satisfaction_score"),
            percentage(F.sum(_nps_contribution()), rating_count).alias("nps_score"),
            F.count_if(net_sentiment > 0).alias("positive_count"),
            F.count_if(net_sentiment == 0).alias("neutral_count"),
            F.count_if(net_sentiment < 0).alias("negative_count"),
        )
    )

    def collect_top_topics(count_col: str) -> Column:
        sort_key = F.when(
            F.isnotnull("topic") & (F.col(count_col) > 0),
            F.struct(-F.col(count_col), "topic"),
        )
        return joined(
            F.slice(F.sort_array(F.collect_list(sort_key))["topic"], 1, TOP_THEMES)
        )

    metric_cols = topic_metrics.drop(*SUMMARY.keys, "topic").columns
    summary = topic_metrics.groupBy(*SUMMARY.keys).agg(
        *(
            F.max(F.when(F.isnull("topic"), F.col(name))).alias(name)
            for name in metric_cols
        ),
        collect_top_topics("response_count").alias("key_themes"),
        collect_top_topics("negative_count").alias("improvement_areas"),
    )
    breakdown = F.struct(
        *(
            F.col(f"{label}_count").alias(label)
            for label in ("positive", "neutral", "negative")
        )
    )
    return SUMMARY.conform(
        summary.withColumn("sentiment_breakdown", F.to_json(breakdown))
    )


def build_score_alerts(summary: DataFrame) -> DataFrame:
    """Build an alert for each group with low NPS, satisfaction or response volume."""
    nps = F.col("nps_score")
    satisfaction = F.col("avg_satisfaction_score")
    volume = F.col("response_count")
    alert_types = {
        "POOR_NPS": nps <= -20,
        "LOW_SATISFACTION": satisfaction <= 5,
        "LOW_RESPONSE_RATE": volume <= 10,
    }
    severities = {
        "HIGH": (nps <= -20) | (satisfaction <= 4),
        "MEDIUM": (nps <= 0) | (satisfaction <= 6),
    }
    return summary.filter(
        (nps <= 10) | (satisfaction <= 7) | (volume <= 20)
    ).withColumns(
        {
            "alert_date": F.date_add("process_date", 1),
            "alert_type": first_matching_label(alert_types, "NEGATIVE_TREND"),
            "severity": first_matching_label(severities, "LOW"),
            "satisfaction_score": satisfaction,
            "response_volume": volume,
            "key_issues": F.col("key_themes"),
        }
    )


def build_customer_segments(responses: DataFrame) -> DataFrame:
    """Compute feedback frequency, NPS, satisfaction and engagement per customer and day from unvalidated responses."""
    rating_sum = F.sum("response_value")
    rating_count = F.count("response_value")
    levels = {
        level: rating_sum >= rating_count * threshold
        for level, threshold in SATISFACTION_THRESHOLDS.items()
    }
    return (
        responses.dropna(subset="customer_id")
        .groupBy("customer_id", F.to_date("submission_date").alias("segment_date"))
        .agg(
            F.count("*").alias("feedback_frequency"),
            rounded_mean(_nps_contribution(), 2).alias("avg_nps"),
            first_matching_label(levels, "LOW").alias("satisfaction_level"),
            rounded_ratio(
                F.count("*") * rating_sum.cast("decimal(18,0)"), rating_count, 2
            ).alias("engagement_score"),
        )
    )


def compute_theme_trends(summary: DataFrame) -> DataFrame:
    """Compare each theme's daily satisfaction with the average across all groups one week earlier."""
    satisfaction_col = "avg_satisfaction_score"
    baseline = summary.groupBy(
        F.date_add("process_date", TREND_DAYS).alias("trend_date")
    ).agg(
        F.sum(satisfaction_col).alias("earlier_total"),
        F.count(satisfaction_col).alias("earlier_scores"),
    )
    score_sum = F.col("total")
    score_count = F.col("scores")
    avg_score = F.try_divide(score_sum.cast("double"), score_count)
    return (
        summary.withColumn("topic_category", explode_delimited("key_themes"))
        .groupBy(F.col("process_date").alias("trend_date"), "topic_category")
        .agg(
            F.count("*").alias("mention_count"),
            F.sum(satisfaction_col).alias("total"),
            F.count(satisfaction_col).alias("scores"),
        )
        .join(baseline, "trend_date", "left")
        .withColumns(
            {
                "sentiment_score": avg_score,
                "impact_score": F.col("mention_count") * avg_score,
            }
        )
        .withColumn(
            "trend_direction",
            classify_trend(
                score_sum, score_count, F.col("earlier_total"), F.col("earlier_scores")
            ),
        )
    )


def compute_nps_trend(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute daily NPS per survey type from valid rated responses, and compare it with the preceding seven days."""
    daily_totals = (
        get_valid_responses(responses, lookups)
        .dropna(subset="response_value")
        .groupBy("process_date", "survey_type")
        .agg(
            F.count("*").alias("rated_answers"),
            F.sum(_nps_contribution()).alias("balance"),
        )
    )
    lookback_window = preceding_days_window(["survey_type"], "process_date", TREND_DAYS)
    current_totals = F.col("balance"), F.col("rated_answers")
    previous_totals = [F.sum(column).over(lookback_window) for column in current_totals]
    return daily_totals.select(
        "process_date",
        "survey_type",
        "rated_answers",
        percentage(*current_totals).cast("decimal(5,2)").alias("nps_score"),
        percentage(*previous_totals).cast("decimal(5,2)").alias("previous_nps_score"),
        classify_trend(*current_totals, *previous_totals).alias("nps_trend"),
    )


def build_dashboard_metrics(
    summary: DataFrame, responses: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute volume against target, average scores, negative feedback share and top issues per day with responses."""
    metric_date = F.col("metric_date")
    total_responses = F.col("total_responses")
    start = F.col("active_period_start")
    end = F.col("active_period_end")
    # Explode each survey into one row per active year to give the range join an equi-join key.
    survey_years = codes(lookups, "SURVEY").withColumn(
        "year", F.explode(F.sequence(F.year(start), F.year(end)))
    )
    volumes = (
        responses.groupBy(F.to_date("submission_date").alias("metric_date"))
        .agg(
            F.count("*").alias("total_responses"),
            F.count_distinct("customer_id").alias("unique_respondents"),
        )
        .join(
            survey_years,
            (F.year(metric_date) == F.col("year")) & metric_date.between(start, end),
            "left",
        )
        .groupBy(metric_date, total_responses, "unique_respondents")
        .agg(
            F.count("code").alias("active_surveys"),
            percentage(total_responses, F.sum("response_target")).alias(
                "response_rate"
            ),
        )
    )
    daily_summary = summary.withColumnRenamed("process_date", "metric_date")
    scores = daily_summary.groupBy(metric_date).agg(
        rounded_mean("nps_score", 2).alias("nps_score"),
        rounded_mean("avg_satisfaction_score", 2).alias("avg_satisfaction"),
        F.sum(
            F.when(
                F.col("negative_count") > F.col("positive_count"),
                F.col("response_count"),
            )
        ).alias("negative"),
    )
    issues = most_frequent_per_group(
        daily_summary, ["metric_date"], "improvement_areas", TOP_THEMES, "issues"
    )
    derived_cols = {
        "negative_feedback_pct": percentage(zero_if_null("negative"), total_responses),
        "top_issues": joined("issues"),
    }
    return (
        volumes.join(scores, "metric_date", "left")
        .join(issues, "metric_date", "left")
        .withColumns(derived_cols)
    )


def run_feedback_aggregation(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Summarise the period's responses, and update the feedback alerts, segments, trends and dashboard."""
    source = context.source
    warehouse = context.warehouse
    timestamp_col = "submission_date"
    with context.ledger.run(JOB_ID, period) as report:
        raw_responses = source.read("feedback_responses")
        lookups = source.read("reference_data")
        responses_with_history = raw_responses.filter(
            period.with_history(TREND_DAYS).holds_time(timestamp_col)
        )
        summary_with_history = materialize(
            build_daily_summary(
                responses_with_history, source.read("customer_profiles"), lookups
            )
        )
        summary = summary_with_history.filter(period.holds_day("process_date"))
        responses = responses_with_history.filter(period.holds_time(timestamp_col))
        context.together(
            lambda: warehouse.replace_days(SUMMARY, summary, period),
            lambda: warehouse.append_new(ALERTS, build_score_alerts(summary)),
            lambda: warehouse.upsert(SEGMENTS, build_customer_segments(responses)),
            lambda: warehouse.upsert(
                TRENDS,
                compute_theme_trends(summary_with_history).filter(
                    period.holds_day("trend_date")
                ),
            ),
            lambda: warehouse.upsert(
                DASHBOARD, build_dashboard_metrics(summary, responses, lookups)
            ),
            lambda: context.quarantine(
                JOB_ID,
                filter_invalid_rows(raw_responses, CHECKS),
                period,
                timestamp_col,
            ),
            lambda: report.update(compute_counters(summary, COUNTERS)),
        )
    return report
