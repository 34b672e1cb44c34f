"""Customer-experience query entry points. Each takes a directory of input tables and returns a DataFrame.

Results backed by a table are written to a temporary warehouse the same way their job writes them, then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.experience import (
    chain,
    feedback,
    feedback_sources,
    interactions,
    journey_paths,
    journey_sentiment,
    journeys,
    sentiment,
    sessions,
    social,
    text_models,
)
from riskloom.plans.context import JobContext
from riskloom.plans.defaults import REPORTING_PERIOD, TRAINING_CUTOFF
from riskloom.scratch import materialize
from riskloom.sources.tables import Source
from riskloom.streaming.batches import read_current_rows


def _load_journey_legs(source: Source) -> DataFrame:
    return journey_paths.build_journey_legs(source.read("interaction_events"))


def _load_feedback_summary(source: Source) -> DataFrame:
    read = source.read
    return feedback.build_daily_summary(
        read("feedback_responses"), read("customer_profiles"), read("reference_data")
    )


def _load_scored_messages(source: Source) -> DataFrame:
    return sentiment.score_messages(
        source.read("interaction_events"), source.read("reference_data")
    )


def _load_daily_sentiment(source: Source) -> DataFrame:
    return sentiment.daily_sentiment(_load_scored_messages(source))


def customer_interactions_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return interactions across all channels, aggregated by customer and day."""
    context = JobContext.temporary(spark, sf_dir)
    interactions.run_customer_interactions(context)
    return context.warehouse.read(interactions.DAILY)


def channel_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily volume, resolution rate, satisfaction and cost per channel."""
    source = Source(spark, sf_dir)
    usage = interactions.aggregate_channel_usage(source.read("interaction_events"))
    return interactions.compute_channel_performance(
        usage, source.read("reference_data")
    )


def interaction_sessions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each customer's interactions using a 30-minute inactivity gap."""
    context = JobContext.temporary(spark, sf_dir)
    sessions.run_sessions(context)
    stored = read_current_rows(context.warehouse, sessions.SESSIONS)
    return stored.drop(
        "channels", "first_event_id", "last_event_id", "end_date", "batch_id"
    )


def channel_switch_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily counts of channel switches within sessions."""
    return sessions.count_channel_switches(
        Source(spark, sf_dir).read("interaction_events")
    )


def session_sequence_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each session's touchpoints for missing, duplicate and out-of-order sequence numbers."""
    return sessions.detect_sequence_faults(
        Source(spark, sf_dir).read("interaction_events")
    )


def journey_mapping_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each journey with its type, outcome, friction points and success probability."""
    context = JobContext.temporary(spark, sf_dir)
    journeys.run_journey_mapping(context)
    return context.warehouse.read(journeys.ANALYSIS)


def journey_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return touchpoint transitions per journey type, with the next best action from each touchpoint."""
    return journey_paths.compute_transition_probabilities(
        _load_journey_legs(Source(spark, sf_dir))
    )


def journey_top_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent paths per journey type for each trailing 30-day window."""
    return journey_paths.get_top_paths(
        materialize(_load_journey_legs(Source(spark, sf_dir)))
    )


def journey_goal_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the completion probability and number of remaining steps for each stage."""
    return journey_paths.compute_goal_probabilities(
        _load_journey_legs(Source(spark, sf_dir))
    )


def journey_funnel_dropoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the journeys that reach and drop off at each stage, per day and journey type."""
    return journey_paths.build_funnel(
        materialize(_load_journey_legs(Source(spark, sf_dir)))
    )


def journey_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment customers by journey type, completion status and friction band."""
    return journeys.build_journey_segments(
        journeys.customer_totals(materialize(_load_journey_legs(Source(spark, sf_dir))))
    )


def journey_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily journey volume, completion rate, duration and top friction points."""
    source = Source(spark, sf_dir)
    outcomes = journeys.build_journey_outcomes(materialize(_load_journey_legs(source)))
    return journeys.build_daily_metrics(outcomes, source.read("interaction_events"))


def journey_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each journey that was abandoned or has high friction or a low success probability."""
    context = JobContext.temporary(spark, sf_dir)
    legs = materialize(_load_journey_legs(context.source))
    stage_stats = journeys.compute_historical_stage_stats(
        journey_paths.stage_visits(legs), journeys.completed_moves(legs)
    )
    journey_map = journeys.build_journey_map(legs, stage_stats)
    context.warehouse.append_new(
        journeys.ALERTS, journeys.build_optimization_alerts(journey_map)
    )
    return context.warehouse.read(journeys.ALERTS)


def journey_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily customer profiles with preferred journey type, completion rate, friction and engagement."""
    context = JobContext.temporary(spark, sf_dir)
    totals = journeys.customer_totals(materialize(_load_journey_legs(context.source)))
    context.warehouse.upsert(journeys.PROFILES, journeys.customer_profiles(totals))
    return context.warehouse.read(journeys.PROFILES)


def journey_sentiment_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each journey with its message sentiment and the touchpoint where sentiment first drops."""
    context = JobContext.temporary(spark, sf_dir)
    journey_sentiment.run_journey_sentiment(context)
    return context.warehouse.read(journey_sentiment.JOURNEY_SENTIMENT)


def feedback_aggregation_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return satisfaction, net promoter score, sentiment and themes per day, survey type and customer segment."""
    context = JobContext.temporary(spark, sf_dir)
    feedback.run_feedback_aggregation(context)
    return context.warehouse.read(feedback.SUMMARY).drop("sentiment_breakdown")


def feedback_sources_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union survey responses, contact-centre messages and social posts, enriched with daily customer context."""
    context = JobContext.temporary(spark, sf_dir)
    feedback_sources.run_feedback_items(context)
    return context.warehouse.read(feedback_sources.ITEMS).drop("process_date")


def feedback_key_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily key terms per survey type, overall and among detractors."""
    source = Source(spark, sf_dir)
    return text_models.extract_key_terms(
        source.read("feedback_responses"), source.read("reference_data")
    )


def feedback_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each response group with a low net promoter score, low satisfaction or low volume."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.append_new(
        feedback.ALERTS,
        feedback.build_score_alerts(_load_feedback_summary(context.source)),
    )
    return context.warehouse.read(feedback.ALERTS)


def feedback_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's daily segment based on response frequency and scores."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.upsert(
        feedback.SEGMENTS,
        feedback.build_customer_segments(context.source.read("feedback_responses")),
    )
    return context.warehouse.read(feedback.SEGMENTS)


def feedback_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each feedback theme's daily satisfaction with overall satisfaction a week earlier."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.upsert(
        feedback.TRENDS,
        feedback.compute_theme_trends(
            materialize(_load_feedback_summary(context.source))
        ),
    )
    return context.warehouse.read(feedback.TRENDS)


def feedback_nps_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each survey type's daily net promoter score with the previous week's."""
    source = Source(spark, sf_dir)
    return feedback.compute_nps_trend(
        source.read("feedback_responses"), source.read("reference_data")
    )


def feedback_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily feedback volume, net promoter score, response rate, negative share and top issues."""
    context = JobContext.temporary(spark, sf_dir)
    source = context.source
    summary = materialize(_load_feedback_summary(source))
    metrics = feedback.build_dashboard_metrics(
        summary, source.read("feedback_responses"), source.read("reference_data")
    )
    context.warehouse.upsert(feedback.DASHBOARD, metrics)
    return context.warehouse.read(feedback.DASHBOARD)


def social_mentions_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated posts from both social feeds in a common schema."""
    context = JobContext.temporary(spark, sf_dir)
    social.run_social_ingest(context)
    return context.warehouse.read(social.MENTIONS).drop("mention_id", "post_date")


def social_sentiment_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return social post sentiment per platform and day."""
    context = JobContext.temporary(spark, sf_dir)
    social.run_social_sentiment(context)
    return read_current_rows(context.warehouse, social.SOCIAL_SENTIMENT).drop(
        "positive_hits", "negative_hits", "batch_id"
    )


def message_sentiment_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lexicon-based sentiment score, emotions and topics for each customer message."""
    return _load_scored_messages(Source(spark, sf_dir)).select(
        "event_id",
        "customer_id",
        "positive_hits",
        "negative_hits",
        "sentiment_score",
        "sentiment_category",
        "emotions",
        "topics",
    )


def sentiment_analysis_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment, emotions, topics and trend per customer, day and channel."""
    context = JobContext.temporary(spark, sf_dir)
    sentiment.run_sentiment_analysis(context)
    return context.warehouse.read(sentiment.ANALYSIS)


def sentiment_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts with severity levels for customers who meet the negative sentiment threshold."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.append_new(
        sentiment.ALERTS,
        sentiment.build_negative_alerts(_load_daily_sentiment(context.source)),
    )
    return context.warehouse.read(sentiment.ALERTS)


def sentiment_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily customer profiles with mean sentiment, volatility, dominant emotion and risk level."""
    context = JobContext.temporary(spark, sf_dir)
    analysis = materialize(_load_daily_sentiment(context.source))
    context.warehouse.upsert(sentiment.PROFILES, sentiment.customer_profiles(analysis))
    return context.warehouse.read(sentiment.PROFILES)


def sentiment_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare sentiment and volume per day, channel and topic with the channel's historical baselines."""
    context = JobContext.temporary(spark, sf_dir)
    context.warehouse.upsert(
        sentiment.TRENDS,
        sentiment.compute_topic_trends(
            materialize(_load_daily_sentiment(context.source))
        ),
    )
    return context.warehouse.read(sentiment.TRENDS)


def sentiment_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily mean sentiment, sentiment distribution, alert counts and source volumes."""
    context = JobContext.temporary(spark, sf_dir)
    source = context.source
    mentions = social.deduplicate_posts(
        social.parse_posts(source.read_optional("landed_feeds").rows)
    )
    metrics = sentiment.dashboard(
        _load_daily_sentiment(source), source.read("interaction_events"), mentions
    )
    context.warehouse.upsert(sentiment.DASHBOARD, metrics)
    return context.warehouse.read(sentiment.DASHBOARD)


def message_topic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a topic model on all customer messages and assign topics to each message."""
    context = JobContext.temporary(spark, sf_dir)
    read = context.source.read
    messages = text_models.tokenize_messages(
        read("interaction_events"), read("reference_data")
    )
    return text_models.TopicModel.load(
        text_models.train_topics(context, messages)
    ).assign(messages)


def experience_chain_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the four customer-experience jobs in order and return their daily counters and deltas."""
    context = JobContext.temporary(spark, sf_dir)
    chain.run_experience_chain(context, REPORTING_PERIOD)
    return chain.build_experience_metrics(context, REPORTING_PERIOD)
