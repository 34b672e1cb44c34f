"""Tests for language identification and the underlying segmentation lattice."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries, words
from riskloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from riskloom.llm.segmentation import FALLBACK_PIECES, Lattice, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_input_columns,
    make_edge_case_documents,
    generate_text,
)
from tests.support import values

PIECES = ["a", "b", "ab", "ba", "aba", "abc", "bb"]
ALPHABETS = {"first": "aeilmnr", "second": "koptuz", "greek": "αβγδε"}


def enumerate_segmentations(word: str) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (FALLBACK_PIECES + i, piece)
        for i, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    if word[0] not in PIECES:
        prefixes.append((ord(word[0]) // 128 % FALLBACK_PIECES, word[0]))
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@pytest.fixture(scope="module")
def model(spark, pieces):
    rows = [
        (n, generate_text(n, 300, alphabet), lang)
        for n in range(5)
        for lang, alphabet in ALPHABETS.items()
    ]
    return fit_language_model(
        make_documents(
            spark, [*rows, (90, "no label"), (91, None, "mute"), (92, "42", "mute")]
        ),
        pieces,
    )


def test_forward_algorithm_sums_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    texts = ["abababba", "a", "cabcb", "中ab"]
    probabilities = np.random.default_rng(1).random(vocabulary.size)
    lattice = Lattice(vocabulary, pa.array(texts))
    weights = np.log(probabilities)[lattice.pieces]

    likelihoods = [
        sum(
            probabilities[piece_ids].prod()
            for piece_ids in enumerate_segmentations(text)
        )
        for text in texts
    ]
    assert np.exp(lattice.log_likelihoods(weights)) == pytest.approx(likelihoods)
    expected_counts = np.zeros(vocabulary.size)
    for text, likelihood in zip(texts, likelihoods):
        for piece_ids in enumerate_segmentations(text):
            np.add.at(
                expected_counts, piece_ids, probabilities[piece_ids].prod() / likelihood
            )
    assert np.bincount(
        lattice.pieces, lattice.edge_shares(weights), vocabulary.size
    ) == pytest.approx(expected_counts)


def test_predicts_language_of_held_out_documents(
    spark, sample_folder, sample_documents
):
    labels = {document.doc_id: document.lang for document in sample_documents}
    held_out = (
        queries.document_languages(spark, sample_folder).filter("held_out").collect()
    )
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98


def test_filters_out_text_in_unknown_languages(spark, model):
    known_rows = [
        (n, generate_text(50 + n, 30, alphabet).upper())
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    filtered_df = filter_by_language_score(
        make_documents(
            spark, [*known_rows, (7, generate_text(7, 30, "бгджлфя")), (8, "...")]
        ),
        model,
    )
    assert values(filtered_df, "doc_id", "lang_pred") == list(enumerate(ALPHABETS))


def test_handles_edge_case_rows_and_empty_input(spark, model, pieces):
    assert model.languages == sorted(ALPHABETS)
    predictions_df = identify_languages(
        make_edge_case_documents(spark).withColumnRenamed("n_chars", "score"), model
    )
    rows = predictions_df.collect()
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and preserves_input_columns(predictions_df)
        and all(0 <= row.score <= 1 for row in rows)
    )
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    }

    empty_model = fit_language_model(make_documents(spark, []), pieces)
    assert values(
        identify_languages(make_documents(spark, [(1, "text")]), empty_model),
        "lang_pred",
    ) == [("und",)]
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_breaks_language_ties_alphabetically(spark, pieces):
    tied_df = make_documents(
        spark, [(1, "the same words " * 99, "b"), (2, "the same words " * 99, "a")]
    )
    actual = values(
        identify_languages(tied_df, fit_language_model(tied_df, pieces)),
        "lang_pred",
        "score",
    )
    assert actual == [("a", pytest.approx(0.5))] * 2


def test_word_cache_computes_only_misses_and_resets_when_full(monkeypatch):
    computed_words = []
    cache = words.WordCache(
        lambda misses: computed_words.extend(misses.to_pylist())
        or pa.compute.utf8_upper(misses)
    )
    assert cache(pa.array(["a", "b"])).to_pylist() == ["A", "B"]
    monkeypatch.setattr(words, "MEMO_BYTES", 0)
    assert cache(pa.array(["c", "b"])).to_pylist() == ["C", "B"]
    assert cache(pa.array(["b"])).to_pylist() == ["B"] and computed_words == [
        "a",
        "b",
        "c",
        "b",
    ]
