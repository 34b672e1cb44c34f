"""Language identification with one unigram model per language over a fixed, published vocabulary.

A word's probability in a language is summed over all its segmentations into pieces, so no particular tokenization
biases the result. The piece probabilities are learned by expectation maximisation (Kudo, "Subword Regularization",
2018). Words are lowercased runs of letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.rows import stored, with_struct_fields
from riskloom.llm.segmentation import Lattice, Vocabulary
from riskloom.llm.words import (
    WorkerCachedFunction,
    WordCache,
    Words,
    apply_in_slices,
    map_texts,
    segment_ids,
    slice_batches,
    split_words,
    segment_sum,
    text_slices,
)

UNDETERMINED = "und"
WORD_START = "▁"
MAX_LANGUAGES = 1_000
LATTICE_BYTES = 128 << 10
SMOOTHING = 0.05
# Expected fraction of words that are names, quotations or noise and should not count against a text's language.
FOREIGN_SHARE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. `log_probabilities` has one row per piece of `Vocabulary(pieces)` and one column per language."""

    pieces: list[str]
    languages: list[str]
    log_probabilities: np.ndarray


def load_letter_pieces(model_path: Path | str) -> list[str]:
    """Load the pieces of a SentencePiece model that can occur in lowercase words."""
    processor = SentencePieceProcessor(model_file=str(model_path))
    pieces = processor.id_to_piece(list(range(len(processor))))
    letter_pattern = regex.compile(rf"{WORD_START}?[\p{{L}}\p{{M}}]*")
    return [
        piece
        for piece in pieces
        if piece == piece.lower() and letter_pattern.fullmatch(piece)
    ]


def fit_language_model(
    labelled_df: DataFrame, pieces: list[str], iterations: int = 3
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns. Rows with a null label or no letters do not contribute.

    The texts are scanned once and aggregated into counts per language and word. Each iteration scans those counts and
    collects one sum per language and piece. To bound the model size, more than `MAX_LANGUAGES` labels raise ValueError.
    """
    batch_df = labelled_df.filter(F.col("lang").isNotNull()).select("lang", "text")
    batch_df = batch_df.mapInArrow(_count_words, "lang string, word string, uses long")
    counts = stored(batch_df.groupBy("lang", "word").agg(F.sum("uses").alias("uses")))
    languages = sorted(
        row.lang
        for row in counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    vocabulary = Vocabulary(pieces)
    log_probabilities = np.full(
        (vocabulary.size, len(languages)), -np.log(vocabulary.size)
    )
    for _ in range(iterations):
        piece_counts = (
            _expected_uses(counts, vocabulary, languages, log_probabilities) + SMOOTHING
        )
        log_probabilities = np.log(piece_counts / piece_counts.sum(axis=0))
    return LanguageModel(pieces, languages, log_probabilities)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language as `lang_pred` and its posterior probability as `score`.

    The posterior includes a uniform background model, so text in an unknown language scores near 0. Ties go to the
    first language by name. Null texts, texts without letters, and models without languages all yield `und` and 0.
    Each row is scored on its text alone, so ids may be null or duplicated.
    """
    identify = WorkerCachedFunction(
        documents.sparkSession,
        _LanguageIdentifier,
        model.pieces,
        model.languages,
        model.log_probabilities,
    )
    return with_struct_fields(
        documents, map_texts(identify, "lang_pred string, score double")
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.99
) -> DataFrame:
    """Run `identify_languages` and keep the rows in a known language with a score of at least `min_score`.

    The posterior is close to 1 after a single sentence, so a lower score indicates real uncertainty.
    """
    predictions = identify_languages(documents, model)
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )


def _extract_letter_runs(texts: pa.Array) -> Words:
    """Reduce each word to its lowercased letter runs, each prefixed with `WORD_START`."""
    words = split_words(texts)
    runs = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", WORD_START
    )
    prefixed = pc.binary_join_element_wise(
        WORD_START, pc.utf8_ltrim(runs, WORD_START), ""
    )
    return words.rewritten(pc.utf8_rtrim(prefixed, WORD_START))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _extract_letter_runs(batch["text"])
        labels = pc.dictionary_encode(batch["lang"])
        label_ids = labels.indices.to_numpy().astype(np.int64)[
            segment_ids(words.bounds)
        ]
        keys, counts = np.unique(label_ids << 32 | words.index, return_counts=True)
        language = labels.dictionary.take(keys >> 32)
        word = words.distinct.take(keys & 0xFFFFFFFF)
        yield pa.record_batch({"lang": language, "word": word, "uses": counts})


def _expected_uses(
    counts: DataFrame, vocab: Vocabulary, languages: list[str], log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language (E-step), weighting each segmentation by its current probability."""
    weights_bc = counts.sparkSession.sparkContext.broadcast(log_probs.ravel())

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights_bc.value))
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_slices(batch["word"], LATTICE_BYTES)
        ):
            lattice = Lattice(vocab, rows["word"])
            language_ids = pc.index_in(
                rows["lang"], value_set=pa.array(languages)
            ).to_numpy()
            idx = lattice.pieces * len(languages) + language_ids[lattice.words]
            np.add.at(
                sums,
                idx,
                lattice.edge_shares(weights_bc.value[idx])
                * rows["uses"].to_numpy()[lattice.words],
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "uses": sums[sums != 0]})

    totals = (
        counts.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    piece_counts = np.zeros(log_probs.shape)
    piece_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return piece_counts


class _LanguageIdentifier:
    def __init__(
        self, pieces: list[str], languages: list[str], log_probabilities: np.ndarray
    ):
        self._vocabulary = Vocabulary(pieces)
        self._names = pa.array([*languages, UNDETERMINED])
        uniform = np.full(self._vocabulary.size, -np.log(self._vocabulary.size))
        self._weights = np.column_stack([log_probabilities, uniform]).astype(np.float32)
        self._word_scores = WordCache(
            lambda words: apply_in_slices(self._score_words, words, LATTICE_BYTES)
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        lattice = Lattice(self._vocabulary, words)
        log_probs = lattice.log_likelihoods(self._weights.take(lattice.pieces, axis=0))
        mixture = np.logaddexp(
            log_probs + np.log1p(-FOREIGN_SHARE),
            log_probs[:, -1:] + np.log(FOREIGN_SHARE),
        )
        return pa.FixedSizeListArray.from_arrays(
            mixture.astype(np.float32).ravel(), len(self._names)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _extract_letter_runs(texts)
        num_languages = len(self._names) - 1
        word_scores = (
            self._word_scores(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, num_languages + 1)
        )
        totals = np.column_stack(
            [
                segment_sum(col.astype(float)[words.index], words.bounds)
                for col in word_scores.T
            ]
        )
        posterior = np.exp(totals - totals.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        totals[:, num_languages], posterior[:, num_languages] = -np.inf, 0
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_idx = np.where(has_letter, totals.argmax(axis=1), num_languages)
        scores = posterior[np.arange(len(best_idx)), best_idx]
        return pa.StructArray.from_arrays(
            [self._names.take(best_idx), scores], ["lang_pred", "score"]
        )
