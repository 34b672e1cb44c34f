"""Ingest Twitter and Facebook posts into one mentions table and aggregate sentiment per platform and day."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.experience.lexicon import (
    ALERT_SCORE,
    MAX_TEXT_LENGTH,
    net_hits,
    rounded_score,
    with_lexicon_hits,
)
from riskloom.operators.ranking import first_row_per_group
from riskloom.plans.context import JobContext
from riskloom.plans.intake import feed_run
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.sinks.warehouse import Table
from riskloom.sources.feeds import (
    DELIVERY_ORDER,
    Feed,
    ParsedFeeds,
    parse_feeds,
    parse_strict_timestamp,
)
from riskloom.streaming.batches import MicroBatch
from riskloom.streaming.runner import StreamJob, run_stream

INGEST_JOB_ID = "social_mentions_ingest"
MERGE_AGGREGATIONS = dict.fromkeys(
    [
        "post_count",
        "positive_posts",
        "negative_posts",
        "positive_hits",
        "negative_hits",
    ],
    F.sum,
)

MENTIONS = Table(
    "social_media_mentions",
    """payload_id bigint, post_index int, platform string, author_handle string, post_timestamp timestamp,
    content string, like_count bigint, reach_metrics string, engagement_metrics string, mention_type string,
    mention_id string, post_date date""",
    keys=("mention_id", "post_date"),
    partition_by=("post_date",),
)
SCORED_POSTS = Table(
    "journals/scored_posts",
    """mention_id string, platform string, post_timestamp timestamp, positive_hits int, negative_hits int,
    post_date date, batch_id bigint""",
    keys=("mention_id",),
    partition_by=("post_date",),
)
SOCIAL_SENTIMENT = Table(
    "social_sentiment",
    """platform string, post_date date, post_count bigint, positive_posts bigint, negative_posts bigint,
    sentiment_score decimal(4,3), alert_threshold_met boolean, positive_hits bigint, negative_hits bigint,
    batch_id bigint""",
    keys=("platform", "post_date"),
    partition_by=("post_date",),
)
JOB = StreamJob(
    "social_sentiment_stream",
    trigger="5 minutes",
    event_time="received_at",
    watermark="1 day",
    output=SOCIAL_SENTIMENT,
    counters={"negative_days": "count_if(alert_threshold_met)"},
)


def _parse_like_count(raw_count: Column) -> Column:
    return F.coalesce(raw_count.try_cast("bigint"), F.lit(0))


def _parse_twitter_post(post: Column) -> Column:
    metrics = F.coalesce(post["public_metrics"], F.lit("{}"))
    return F.struct(
        F.coalesce(post["username"], F.lit("unknown")).alias("author_handle"),
        parse_strict_timestamp(post["created_at"]).alias("post_timestamp"),
        post["text"].alias("content"),
        _parse_like_count(F.get_json_object(metrics, "$.like_count")).alias(
            "like_count"
        ),
        metrics.alias("reach_metrics"),
        metrics.alias("engagement_metrics"),
    )


def _parse_facebook_post(post: Column) -> Column:
    like_count = _parse_like_count(
        F.get_json_object(post["likes"], "$.summary.total_count")
    )
    null_string = F.lit(None).cast("string")
    return F.struct(
        null_string.alias("author_handle"),
        parse_strict_timestamp(post["created_time"]).alias("post_timestamp"),
        F.coalesce(post["message"], F.lit("")).alias("content"),
        like_count.alias("like_count"),
        F.format_string('{"likes":%d}', like_count).alias("reach_metrics"),
        null_string.alias("engagement_metrics"),
    )


FEEDS = (
    Feed(
        "TWITTER",
        "data",
        "text string, created_at string, username string, public_metrics string",
        _parse_twitter_post,
    ),
    Feed(
        "FACEBOOK",
        "data",
        "message string, created_time string, likes string",
        _parse_facebook_post,
    ),
)


def parse_posts(payloads: DataFrame) -> ParsedFeeds:
    return parse_feeds(payloads, FEEDS, required=["post_timestamp", "content"])


def deduplicate_posts(parsed: ParsedFeeds) -> DataFrame:
    """Deduplicate posts by platform, author, timestamp and content, keeping the first delivery."""
    dedup_key = F.to_json(
        F.struct(
            "feed",
            "author_handle",
            F.unix_micros("post_timestamp").alias("at"),
            "content",
        )
    )
    posts = parsed.entries.withColumn("mention_id", F.sha2(dedup_key, 256))
    return MENTIONS.conform(
        first_row_per_group(posts, ["mention_id"], DELIVERY_ORDER)
        .withColumnsRenamed({"feed": "platform", "position": "post_index"})
        .withColumns(
            {"mention_type": F.lit("MENTION"), "post_date": F.to_date("post_timestamp")}
        )
    )


def aggregate_daily_totals(scored_posts: DataFrame) -> DataFrame:
    return scored_posts.groupBy(*SOCIAL_SENTIMENT.keys).agg(
        F.count("*").alias("post_count"),
        F.count_if(net_hits() > 0).alias("positive_posts"),
        F.count_if(net_hits() < 0).alias("negative_posts"),
        F.sum("positive_hits").alias("positive_hits"),
        F.sum("negative_hits").alias("negative_hits"),
    )


def with_sentiment_score(
    totals: DataFrame, alert_threshold: Decimal = ALERT_SCORE
) -> DataFrame:
    """Add the sentiment score per platform and day, flagging scores at or below the alert threshold."""
    score = rounded_score(F.col("positive_hits"), F.col("negative_hits"))
    return totals.withColumns(
        {"sentiment_score": score, "alert_threshold_met": score <= alert_threshold}
    )


def run_social_ingest(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Append posts landed since the start of the period, skipping existing ones. Missing feeds are not an error."""
    warehouse = context.warehouse
    with feed_run(context, INGEST_JOB_ID, period) as (payloads, report):
        parsed = parse_posts(payloads).materialized()
        initial_count = warehouse.read(MENTIONS).count()
        context.together(
            lambda: warehouse.append_new(MENTIONS, deduplicate_posts(parsed)),
            lambda: context.quarantine("social_payloads", parsed.skipped),
        )
        report.update(
            records_processed=warehouse.read(MENTIONS).count() - initial_count
        )
    return report


def run_social_sentiment(
    context: JobContext, sentiment_alert_score: Decimal = ALERT_SCORE
) -> Report:
    """Incrementally update sentiment per platform and day from the stream of feed payloads."""

    def process_batch(batch: MicroBatch) -> None:
        parsed = parse_posts(batch.rows).materialized()
        posts = deduplicate_posts(parsed).filter(
            F.length("content").between(1, MAX_TEXT_LENGTH)
        )
        post_texts = posts.select(
            "mention_id", "platform", "post_timestamp", "post_date", "content"
        )
        scored_posts = with_lexicon_hits(
            post_texts, "content", context.source.read("reference_data")
        )
        admitted = batch.take_in(
            SCORED_POSTS, scored_posts, "post_timestamp", parsed.skipped
        )
        totals = batch.with_earlier_totals(
            SOCIAL_SENTIMENT,
            aggregate_daily_totals(admitted.rows),
            admitted.days,
            MERGE_AGGREGATIONS,
        )
        batch.revise(
            SOCIAL_SENTIMENT,
            with_sentiment_score(totals, sentiment_alert_score),
            admitted.days,
        )

    return run_stream(
        context, JOB, context.source.stream("landed_feeds"), process_batch
    )
