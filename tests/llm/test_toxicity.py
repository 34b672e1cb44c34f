"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.deobfuscation import (
    NOTHING,
    NGRAM_ORDER,
    SYMBOL_BITS,
    Deobfuscator,
    fit_character_model,
    build_lattice,
    encode_symbols,
)
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_input_columns,
    make_edge_case_documents,
)
from tests.support import roc_auc, values

LABEL_SCHEMA = "doc_id long, toxic int"
BENIGN_WORDS = "you are a good person and i like the little book that will tell us all about this idea".split()
INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "i.d.i.o.t": "idiot",
    "idioooooot!!!": "idiot",
    "l 0 s 3 r": "loser",
    "$tup*d": "stupid",
    "stu\u200bpid,loser": "stupid loser",
    "w0rthle$$": "worthless",
    "wwworthlesssss": "worthless",
    "s t u p i d l o s e r": "stupid loser",
    "id iot": "idiot",
    "st up id": "stupid",
    "1d 10t": "idiot",
    "wor thless lo ser": "worthless loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (
            n,
            " ".join(
                rng.choices(BENIGN_WORDS, k=20) + rng.choices(INSULTS, k=n % 5 == 0)
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        make_documents(spark, [*rows, (0, None)]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        max_labels=300,
    )


def test_deobfuscates_insults_and_preserves_plain_words(model):
    deobfuscator = Deobfuscator(model.character_counts)
    expected_by_input = {
        f"Good book, {obfuscated} 42": f"good book {word} 42"
        for obfuscated, word in OBFUSCATED_INSULTS.items()
    }
    expected_by_input |= {None: "", "tell i": "tell i", "a i will": "a i will"}
    assert deobfuscator(pa.array(list(expected_by_input))).to_pylist() == list(
        expected_by_input.values()
    )


def test_decodes_leetspeak_without_letters_and_preserves_numbers_and_symbols(spark):
    deobfuscator = Deobfuscator(
        fit_character_model(
            make_documents(spark, [(1, " ".join([*BENIGN_WORDS, "ass"] * 50))])
        )
    )
    plain_text = "the book $5 42 2024 1000 + *** !!! 🙂"
    assert deobfuscator(pa.array(["you @$$", "you 4$5", plain_text])).to_pylist() == [
        "you ass",
        "you ass",
        plain_text,
    ]
    assert deobfuscator(pa.array([None, ""])).to_pylist() == ["", ""]


@pytest.mark.parametrize("written", ["1d10t", "b00k$", "a-ll!", "t3lll", "!*x"])
def test_viterbi_matches_exhaustive_search(model, written):
    deobfuscator = Deobfuscator(model.character_counts)
    candidates, channel_scores = build_lattice(np.array([*map(ord, written)]))

    def score_word(word: str) -> float:
        symbols = encode_symbols(
            np.array([*map(ord, " " * (NGRAM_ORDER - 1) + word + " ")])
        )
        ngrams = np.lib.stride_tricks.sliding_window_view(symbols, NGRAM_ORDER) @ 2 ** (
            SYMBOL_BITS * np.arange(NGRAM_ORDER)[::-1]
        )
        return deobfuscator.log_probabilities(ngrams).sum()

    def score_and_decode_path(path: tuple[int, ...]) -> tuple[float, str]:
        indices = range(len(written)), path
        words = "".join(
            chr(code_point)
            for code_point in candidates[indices]
            if code_point != NOTHING
        ).split()
        return channel_scores[indices].sum() + sum(map(score_word, words)), " ".join(
            words
        )

    _, expected = max(
        map(
            score_and_decode_path,
            product(*(np.flatnonzero(scores > -np.inf) for scores in channel_scores)),
        )
    )
    assert deobfuscator(pa.array([written])).to_pylist() == [expected]


def test_obfuscated_insults_score_as_toxic(spark, model):
    sentence = " ".join(BENIGN_WORDS)
    rows = [(1, f"{sentence} {obfuscated}") for obfuscated in OBFUSCATED_INSULTS] + [
        (0, sentence),
        (0, f"{sentence} g00d b o o k"),
    ]
    scores = values(
        score_toxicity(make_documents(spark, rows), model), "doc_id", "score"
    )
    assert all((score >= 0.5) == is_toxic for is_toxic, score in scores)


def test_holdout_auc_and_accuracy_meet_thresholds(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    holdout_rows = (
        queries.toxicity_scores(spark, sample_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert roc_auc((row.score, row.toxic) for row in holdout_rows) >= 0.85
    assert np.mean([row.predicted == row.toxic for row in holdout_rows]) >= 0.92


def test_handles_edge_case_rows_and_empty_input(spark, model):
    scored_df = score_toxicity(
        make_edge_case_documents(spark).withColumnRenamed("n_chars", "score"), model
    )
    scores = [score for (score,) in values(scored_df, "score")]
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and all(0 <= score < 0.5 for score in scores)
        and preserves_input_columns(scored_df)
    )

    empty_model = fit_toxicity(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert values(
        score_toxicity(make_documents(spark, [(1, "1d10t")]), empty_model), "score"
    ) == [(0.5,)]
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
