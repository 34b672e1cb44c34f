"""Latent Dirichlet allocation by batch variational Bayes (Blei, Ng and Jordan, 2003).

Unlike Spark ML's sampling optimiser, each iteration reads every document exactly once, regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.ml.registry import ModelVersion
from riskloom.scratch import materialize

# Dirichlet priors: topic distributions are sparse, and every word has a non-zero probability in every topic.
TOPIC_PRIOR = 0.1
WORD_PRIOR = 0.05
INFERENCE_STEPS = 15
SEED = 1


@dataclass(frozen=True)
class Topics:
    """LDA model over arrays of `buckets`. `uses` holds the expected count per known bucket (row) and topic (column)."""

    buckets: np.ndarray
    uses: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, num_topics: int, num_iterations: int) -> Self:
        """Fit the model. The model and the counts collected per iteration have one row per observed bucket."""
        documents = materialize(documents.select("buckets"))
        vocabulary = (
            documents.select(F.explode("buckets")).distinct().toArrow()[0].to_numpy()
        )
        model = cls(
            np.sort(vocabulary),
            np.random.default_rng(SEED).gamma(100, 0.01, (len(vocabulary), num_topics)),
        )
        for _ in range(num_iterations if len(vocabulary) else 0):
            model = cls(model.buckets, model._expected_uses(documents))
        return model

    @classmethod
    def load(cls, version: ModelVersion, artifact_name: str) -> Self:
        saved = version.read_json(artifact_name)
        return cls(np.array(saved["buckets"], int), np.array(saved["uses_per_topic"]).T)

    def save(self, version: ModelVersion, artifact_name: str) -> None:
        version.write_json(
            artifact_name,
            {"buckets": self.buckets.tolist(), "uses_per_topic": self.uses.T.tolist()},
        )

    def leading_buckets(self, top_n: int) -> list[list[int]]:
        return self.buckets[
            np.argsort(-self.uses, axis=0, kind="stable")[:top_n].T
        ].tolist()

    def with_shares(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add each document's topic distribution, which sums to 1."""
        infer = self._inference(documents)

        def compute_distributions(buckets: pa.Array) -> pa.Array:
            weights = infer(buckets)[0]
            return pa.array(
                list(weights / weights.sum(axis=1, keepdims=True)),
                pa.list_(pa.float64()),
            )

        return documents.withColumn(
            output_col, F.arrow_udf(compute_distributions, "array<double>")("buckets")
        )

    def _expected_uses(self, documents: DataFrame) -> np.ndarray:
        infer = self._inference(documents)
        shape = self.uses.shape

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                np.add.at(sums, *infer(batch["buckets"])[1:])
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "uses": sums[sums != 0]}
            )

        totals = (
            documents.mapInArrow(run_e_step, "cell long, uses double")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        expected_counts = np.zeros(shape)
        expected_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        return expected_counts

    def _inference(
        self, documents: DataFrame
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Build an executor function returning document topic weights and each known word's index and topic posterior."""
        smoothed = self.uses + WORD_PRIOR
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.buckets, smoothed / smoothed.sum(axis=0))
        )

        def infer(docs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            buckets, probabilities = broadcast_model.value
            words = docs.flatten().to_numpy()
            is_known = np.isin(words, buckets)
            doc_ids = np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy())[
                is_known
            ]
            word_ids = np.searchsorted(buckets, words[is_known])
            likelihoods = probabilities[word_ids]
            weights = np.ones((len(docs), probabilities.shape[1]))
            for _ in range(INFERENCE_STEPS):
                # Approximate exp(digamma(x)) with one recurrence step and the expansion around x + 1/2
                exp_digamma = (weights + 0.5 + 1 / (24 * weights + 12)) * np.exp(
                    -1 / weights
                )
                posteriors = likelihoods * exp_digamma[doc_ids]
                posteriors /= posteriors.sum(axis=1, keepdims=True)
                weights = TOPIC_PRIOR + np.column_stack(
                    [np.bincount(doc_ids, probs, len(docs)) for probs in posteriors.T]
                )
            return weights, word_ids, posteriors

        return infer
