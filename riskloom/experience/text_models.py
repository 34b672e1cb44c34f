"""Lexicon-free analysis of customer text: key term extraction, sentiment classification and topic modeling."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.experience import feedback, lexicon, sentiment
from riskloom.functions.grading import first_matching_label
from riskloom.functions.text import words
from riskloom.ml.classifiers import Classifier, evaluate
from riskloom.ml.registry import ModelVersion
from riskloom.ml.topics import Topics
from riskloom.operators.quality import filter_valid_rows, deduplicate_by_id, split
from riskloom.operators.ranking import first_row_per_group, top_n_per_group
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.scratch import materialize
from riskloom.sources.lookups import codes

TOP_TERMS = 5

SENTIMENT_MODEL = "answer_sentiment"
NUM_HASH_FEATURES = 2**16

TOPIC_MODEL = "message_topics"
NUM_TOPICS = 8
NUM_WORD_BUCKETS = 2**18
LDA_ITERATIONS = 15


def extract_key_terms(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the top TF-IDF terms per day and survey type, for all responses and for detractors only."""
    group_keys = ["scope", "process_date", "survey_type"]
    is_detractor = F.col("response_value") <= feedback.DETRACTOR_UP_TO
    term_counts = materialize(
        feedback.get_valid_responses(responses, lookups)
        .withColumn("term", F.explode(words("response_text")))
        .join(
            codes(lookups, "STOPWORD").select(F.col("code").alias("term")),
            "term",
            "left_anti",
        )
        .groupBy(*group_keys[1:], "term")
        .agg(F.count("*").alias("ALL"), F.count_if(is_detractor).alias("DETRACTORS"))
        .unpivot(
            [*group_keys[1:], "term"], ["ALL", "DETRACTORS"], "scope", "occurrences"
        )
        .filter(F.col("occurrences") > 0)
    )
    groups_per_scope = (
        term_counts.select(*group_keys)
        .distinct()
        .groupBy("scope")
        .agg(F.count("*").alias("groups"))
    )
    document_frequency = F.count("*").over(Window.partitionBy("scope", "term"))
    tf_idf = F.col("occurrences") * F.ln(1 + F.col("groups") / document_frequency)
    scored_terms = term_counts.join(F.broadcast(groups_per_scope), "scope").withColumn(
        "tf_idf", tf_idf
    )
    top_terms = top_n_per_group(
        scored_terms,
        group_keys,
        [F.round("tf_idf", 6).desc(), "term"],
        TOP_TERMS,
        "term_rank",
    )
    return top_terms.select(*group_keys, "term_rank", "term", "occurrences", "tf_idf")


def featurize_responses(responses: DataFrame) -> DataFrame:
    """Return responses that contain words, with hashed unigrams and bigrams as `features`.

    The `label` is true for promoters, false for detractors and null otherwise.
    """
    rating = F.col("response_value")
    text = F.col("response_text")
    is_promoter = rating.between(feedback.PROMOTER_FROM, 10)
    label = F.when(
        is_promoter | rating.between(1, feedback.DETRACTOR_UP_TO), is_promoter
    )
    tokenized = responses.filter(
        (F.length(text) <= feedback.MAX_RESPONSE_LENGTH) & text.rlike(r"\p{L}")
    ).select(
        "response_id",
        "submission_date",
        label.alias("label"),
        words(text).alias("words"),
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    with_terms = with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    featurized = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(with_terms)
    return featurized.drop("words", "pairs", "terms")


def predict_sentiment(featurized: DataFrame, classifier: Classifier) -> DataFrame:
    """Predict a sentiment score from -1 to 1 for each response, using only its text."""
    score = 2 * F.col("positive") - 1
    label = F.col("label")
    return classifier.score(featurized, "positive").select(
        "response_id",
        first_matching_label({"POSITIVE": label, "NEGATIVE": ~label}, None).alias(
            "label"
        ),
        score.alias("sentiment_score"),
        lexicon.sentiment_category(score).alias("sentiment_category"),
    )


def run_sentiment_training(context: JobContext, cutoff: date) -> Report:
    """Train a sentiment model on labeled responses before `cutoff`, evaluate it on the rest, and register it."""
    with (
        context.ledger.run("sentiment_model_training") as report,
        context.models.new_version(SENTIMENT_MODEL) as version,
    ):
        labeled = materialize(
            featurize_responses(context.source.read("feedback_responses")).dropna(
                subset="label"
            )
        )
        test_set, train_set = split(
            labeled, Period(first=cutoff).holds_time("submission_date")
        )
        estimator = LogisticRegression(
            maxIter=25, regParam=0.003, standardization=False, tol=1e-4
        )
        classifier = Classifier.fit(estimator, train_set, ["response_id"], constant=0.5)
        classifier.save(version, "classifier")
        version.metrics.update(
            cutoff=cutoff,
            **evaluate(classifier.score(test_set, "positive"), "positive", 0.5),
        )
        report.update(
            records_processed=labeled.count(),
            model_version=version.version,
            **version.metrics,
        )
    return report


def tokenize_messages(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Tokenize valid messages into `words`, remove stop words and drop messages with no tokens left."""
    messages = deduplicate_by_id(
        filter_valid_rows(sentiment.filter_message_events(events), sentiment.CHECKS),
        "event_id",
        "message_content",
    )
    tokenized = messages.select("event_id", words("message_content").alias("words"))
    return materialize(lexicon.remove_stop_words(tokenized, "words", lookups)).filter(
        F.size("words") > 0
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(NUM_WORD_BUCKETS))


def _with_buckets(messages: DataFrame) -> DataFrame:
    return messages.withColumn("buckets", F.transform("words", _hash_bucket))


@dataclass(frozen=True)
class TopicModel:
    """Latent Dirichlet allocation (LDA) over the full hashed vocabulary, with top terms per topic in `leading_terms`."""

    topics: Topics
    leading_terms: list[list[str]]

    @classmethod
    def load(cls, version: ModelVersion) -> Self:
        return cls(Topics.load(version, "topics"), version.metrics["topics"])

    def assign(self, messages: DataFrame) -> DataFrame:
        """Return each message's topic weights and dominant topic. Fully out-of-vocabulary messages get uniform weights."""
        dominant_topic = (
            F.array_position("topic_weights", F.array_max("topic_weights")) - 1
        ).cast("int")
        return self.topics.with_shares(_with_buckets(messages), "topic_weights").select(
            "event_id",
            F.size("words").alias("word_count"),
            dominant_topic.alias("topic_id"),
            "topic_weights",
            F.lit(self.leading_terms)
            .cast("array<array<string>>")[dominant_topic]
            .alias("topic_terms"),
        )


def read_vocabulary(spark: SparkSession, version: ModelVersion) -> DataFrame:
    """Read a topic model's training vocabulary: each `word` with its `count` and hash `bucket`."""
    return spark.read.parquet(f"{version.path}/vocabulary")


def train_topics(context: JobContext, messages: DataFrame) -> ModelVersion:
    """Fit a topic model on the full corpus and register it with its vocabulary as a new version."""
    with context.models.new_version(TOPIC_MODEL) as version:
        word_counts = (
            messages.select(F.explode("words").alias("word")).groupBy("word").count()
        )
        word_counts.withColumn("bucket", _hash_bucket(F.col("word"))).write.parquet(
            f"{version.path}/vocabulary"
        )
        topics = Topics.fit(_with_buckets(messages), NUM_TOPICS, LDA_ITERATIONS)
        topics.save(version, "topics")

        vocabulary = read_vocabulary(context.spark, version)
        top_buckets = topics.leading_buckets(TOP_TERMS)
        candidate_words = vocabulary.filter(
            F.col("bucket").isin([bucket for topic in top_buckets for bucket in topic])
        )
        top_word_by_bucket = dict(
            first_row_per_group(candidate_words, ["bucket"], [F.desc("count"), "word"])
            .select("bucket", "word")
            .collect()
        )
        topic_terms = [
            [top_word_by_bucket[bucket] for bucket in topic] for topic in top_buckets
        ]
        version.metrics.update(vocabulary_size=vocabulary.count(), topics=topic_terms)
    return version


def run_topic_training(context: JobContext) -> Report:
    """Train a topic model on customer messages and register it with its vocabulary."""
    with context.ledger.run("topic_model_training") as report:
        messages = tokenize_messages(
            context.source.read("interaction_events"),
            context.source.read("reference_data"),
        )
        version = train_topics(context, messages)
        report.update(
            records_processed=messages.count(),
            model_version=version.version,
            **version.metrics,
        )
    return report
