"""Tests for model quality on held-out data and for numerical invariants of model outputs."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.experience import queries as experience
from riskloom.experience import text_models
from riskloom.ml.registry import ModelNotFound
from riskloom.plans.context import JobContext
from riskloom.plans.defaults import TRAINING_CUTOFF
from tests.support import (
    SimulatedStop,
    utc_datetime,
    run_reference_sql,
    to_records,
    roc_auc,
    values,
)


def index_by_week(
    rows: list[dict], date_column: str = "feature_date"
) -> dict[tuple, dict]:
    rows_by_key = {(row["customer_id"], row[date_column]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@pytest.fixture(scope="module")
def weeks(sample_folder) -> dict[tuple, dict]:
    return index_by_week(to_records(run_reference_sql("customer_weeks", sample_folder)))


def held_out_auc(
    rows: dict[tuple, dict], score_column: str, labeled_weeks: dict[tuple, dict]
) -> float:
    assert rows.keys() == labeled_weeks.keys()
    assert all(0 <= row[score_column] <= 1 for row in rows.values())
    return roc_auc(
        (row[score_column], labeled_weeks[key]["label"])
        for key, row in rows.items()
        if key[1] >= TRAINING_CUTOFF
    )


def test_incomplete_model_version_is_not_loaded(context_of):
    registry = context_of().models
    with pytest.raises(SimulatedStop), registry.new_version("model") as version:
        version.write_json("part", {})
        raise SimulatedStop
    with pytest.raises(ModelNotFound):
        registry.load("model")


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_goal_probabilities_match_fixed_point_iteration(either_spark, request, folder):
    folder = request.getfixturevalue(folder)
    transitions = defaultdict(Counter)
    for step in to_records(run_reference_sql("journey_steps", folder)):
        transitions[step["journey_type"], step["touchpoint_type"]][
            step["next_touchpoint"], step["completed"]
        ] += 1
    estimates = dict.fromkeys(transitions, np.zeros(2))
    for _ in range(400):
        for (journey_type, state), counts in transitions.items():
            outcomes = [
                [completed, 0] if target is None else estimates[journey_type, target]
                for target, completed in counts
            ]
            estimates[journey_type, state] = np.average(
                outcomes, axis=0, weights=list(counts.values())
            ) + [0, 1]

    actual = {
        row[:2]: row[2:]
        for row in values(experience.journey_goal_probability(either_spark, folder))
    }
    assert actual == {
        key: pytest.approx((counts.total(), *estimates[key]), rel=1e-9)
        for key, counts in transitions.items()
    }


def test_learned_topics_agree_with_lexicon(spark, sample_folder):
    lexicon_topics = {
        row["event_id"]: row["topics"]
        for row in to_records(
            run_reference_sql("message_sentiment_scores", sample_folder)
        )
    }
    rows = to_records(experience.message_topic_model(spark, sample_folder))
    label_counts = defaultdict(Counter)
    for row in rows:
        assert (
            sum(row["topic_weights"]) == pytest.approx(1)
            and len(row["topic_weights"]) == 8
        )
        assert row["topic_id"] == np.argmax(row["topic_weights"])
        if len(lexicon_topics[row["event_id"]]) == 1:
            label_counts[row["topic_id"]].update(lexicon_topics[row["event_id"]])
    assert len({(row["topic_id"], *row["topic_terms"]) for row in rows}) <= 8
    assert sum(max(counts.values()) for counts in label_counts.values()) >= 0.4 * sum(
        map(Counter.total, label_counts.values())
    )


def test_out_of_vocabulary_message_has_uniform_topic_weights(spark, awkward_folder):
    context = JobContext.temporary(spark, awkward_folder)
    assert text_models.run_topic_training(context)["vocabulary_size"] == 9
    model = text_models.TopicModel.load(context.models.load(text_models.TOPIC_MODEL))
    unknown_words_df = spark.createDataFrame(
        [(1, ["unheard", "unheard"])], "event_id long, words array<string>"
    )
    assert values(
        model.assign(unknown_words_df), "word_count", "topic_id", "topic_weights"
    ) == [(2, 0, (0.125,) * 8)]


def test_rare_word_messages_get_learned_topic_weights(spark, context_of):
    rows = [
        (n, [f"theme{n % 8}"] * 6 + [f"rare{n}x{position}" for position in range(5)])
        for n in range(5_000)
    ]
    schema = "event_id long, words array<string>"
    version = text_models.train_topics(
        context_of(), spark.createDataFrame(rows, schema)
    )
    assert text_models.read_vocabulary(spark, version).count() == 25_008

    rare_words_df = spark.createDataFrame(
        [(event_id, words[6:]) for event_id, words in rows], schema
    )
    topic_weights = values(
        text_models.TopicModel.load(version).assign(rare_words_df), "topic_weights"
    )
    assert all(max(weights) > 0.25 for (weights,) in topic_weights)
