"""Toxicity scoring of deobfuscated text.

Labelled documents are used to estimate how strongly each word and stem indicates toxicity. A document's features are
its highest word strengths and their density, which a logistic regression maps to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    deobfuscate_text,
)
from riskloom.llm.rows import stored
from riskloom.llm.words import (
    ArrayFunction,
    WorkerCachedFunction,
    Words,
    hash_words,
    map_texts,
    offsets_within_segments,
    segment_ids,
    find_run_bounds,
    slice_batches,
    split_words,
)

STEM_LENGTHS = (4, 5, 7)
TERM_BITS = 22
TOP_K_WORDS = 3
# Assumed P(toxic | document contains a truly toxic term), the hypothesis that each term's counts are tested against.
MARKER_PRECISION = 0.98
L2_PENALTY = 0.1
NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted character model, hashed term strengths and logistic regression coefficients."""

    character_counts: np.ndarray
    strengths: np.ndarray
    coefficients: np.ndarray


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> ToxicityModel:
    """Fit the character model on all texts and the classifier on `labels` (`doc_id`, `toxic` 0 or 1).

    The classifier uses at most `max_labels` labelled documents, sampled by id hash. Null ids and null labels are
    skipped, and an id is toxic if any of its labels is positive. Without labels, every score is 0.5.
    """
    spark = documents.sparkSession
    character_counts = fit_character_model(documents)
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = stored(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels))
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = stored(
        labelled.select(
            "doc_id", "toxic", deobfuscate_text(spark, character_counts).alias("text")
        )
    )

    toxic_count, total_count = examples.agg(F.count_if("toxic"), F.count("*")).first()
    base_rate = min((toxic_count + 1) / (total_count + 2), 0.5)
    toxic_llr = np.log(MARKER_PRECISION / base_rate)
    clean_llr = np.log((1 - MARKER_PRECISION) / (1 - base_rate))
    term_llrs = _term_log_likelihood_ratios(
        examples, float(toxic_llr), float(clean_llr)
    )
    # Leave-one-out: subtract each example's own contribution so that it is featurized like an unseen document.
    featurizers = {
        label: WorkerCachedFunction(
            spark, _build_featurizer, _term_strengths(term_llrs - llr)
        )
        for label, llr in ((True, toxic_llr), (False, clean_llr))
    }

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for label, featurizer in featurizers.items():
                rows = batch.filter(
                    batch["toxic"].to_numpy(zero_copy_only=False) == label
                )
                yield rows.drop_columns("text").append_column(
                    "features", featurizer(rows["text"])
                )

    featurized = examples.withColumn("doc_id", F.col("doc_id").cast("long"))
    featurized = featurized.mapInArrow(
        featurize, "doc_id long, toxic boolean, features array<double>"
    )
    table = (
        featurized.groupBy("doc_id", "toxic")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, TOP_K_WORDS + 3)
    )
    coefficients = _fit_logistic_regression(features, table["toxic"].to_numpy())
    return ToxicityModel(character_counts, _term_strengths(term_llrs), coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, computed on the full deobfuscated text.

    A null text is scored as an empty one, with no toxic words. Scores depend only on the text, so ids may be null or
    duplicated. Empty input gives an empty result.
    """
    scorer = WorkerCachedFunction(
        documents.sparkSession,
        _build_scorer,
        model.character_counts,
        model.strengths,
        model.coefficients,
    )
    return documents.withColumn("score", map_texts(scorer, "double"))


def _build_featurizer(strengths: np.ndarray) -> ArrayFunction:
    return lambda texts: pa.array(
        list(_extract_features(split_words(texts), strengths)), pa.list_(pa.float64())
    )


def _build_scorer(
    character_counts: np.ndarray, strengths: np.ndarray, coefficients: np.ndarray
) -> ArrayFunction:
    deobfuscate = Deobfuscator(character_counts)
    return lambda texts: pa.array(
        _sigmoid(
            _extract_features(split_words(deobfuscate(texts)), strengths) @ coefficients
        )
    )


def _hash_terms(words: Words) -> np.ndarray:
    return (hash_words(words.distinct, STEM_LENGTHS) >> 64 - TERM_BITS).astype(np.int64)


def _term_log_likelihood_ratios(
    examples: DataFrame, toxic_llr: float, clean_llr: float
) -> np.ndarray:
    """Return each term's log-likelihood ratio (LLR) of toxic versus uninformative, or -inf for benign terms."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << TERM_BITS), np.int32)
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            labels = batch["toxic"].cast(pa.int64()).to_numpy()
            doc_terms = np.sort(
                (
                    segment_ids(words.bounds)[:, None] << TERM_BITS
                    | _hash_terms(words)[words.index]
                ).ravel()
            )
            doc_terms = doc_terms[find_run_bounds(doc_terms)[:-1]]
            np.add.at(
                doc_freqs.ravel(),
                labels[doc_terms >> TERM_BITS] << TERM_BITS | doc_terms % 2**TERM_BITS,
                np.int32(1),
            )
        (buckets,) = np.nonzero(doc_freqs.any(axis=0))
        yield pa.record_batch(
            {
                "cell": buckets,
                "clean": doc_freqs[0, buckets],
                "toxic": doc_freqs[1, buckets],
            }
        )

    counts = examples.select("toxic", "text").mapInArrow(
        count_doc_frequencies, "cell long, clean int, toxic int"
    )
    scored_terms = counts.groupBy("cell").agg(
        (F.sum("toxic") * toxic_llr + F.sum("clean") * clean_llr).alias("evidence")
    )
    candidate_terms = scored_terms.filter(F.col("evidence") > clean_llr).toArrow()
    term_llrs = np.full(1 << TERM_BITS, -np.inf, np.float32)
    term_llrs[candidate_terms["cell"].to_numpy()] = candidate_terms[
        "evidence"
    ].to_numpy()
    return term_llrs


def _term_strengths(term_llrs: np.ndarray) -> np.ndarray:
    return np.log1p(np.maximum(term_llrs, 0)).astype(np.float16)


def _extract_features(words: Words, strengths: np.ndarray) -> np.ndarray:
    """Return one feature row per text: top word strengths, log toxic word density, log word count and an intercept."""
    word_counts = np.diff(words.bounds)
    word_strengths = (
        strengths[_hash_terms(words)].astype(np.float32).max(axis=1)[words.index]
    )
    (toxic_indices,) = np.nonzero(word_strengths)
    text_indices = np.searchsorted(words.bounds, toxic_indices, side="right") - 1
    word_strengths = word_strengths[toxic_indices].astype(float)
    order = np.lexsort((-word_strengths, text_indices))
    rank = offsets_within_segments(find_run_bounds(text_indices))
    top_strengths = np.zeros((len(word_counts), TOP_K_WORDS))
    is_top_k = rank < TOP_K_WORDS
    top_strengths[text_indices[is_top_k], rank[is_top_k]] = word_strengths[
        order[is_top_k]
    ]
    density = np.bincount(
        text_indices, word_strengths**4, minlength=len(word_counts)
    ) / (word_counts + 10)
    return np.column_stack(
        [
            top_strengths,
            np.log1p(density),
            np.log1p(word_counts),
            np.ones(len(word_counts)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + L2_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + L2_PENALTY * coefficients
        )
    return coefficients
