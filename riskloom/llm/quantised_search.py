"""Exact nearest-neighbour search by cosine similarity, using a block matrix join of 8-bit codes.

Unit vectors are quantised to int8, and their cosines are estimated tile by tile from dot products of the codes. The
norms of the quantisation errors bound the estimation error, so a pair is pruned if its upper bound is below the query's
kth best score. The few remaining pairs are rescored from the original vectors and merged into a heap per query. The
bounds always hold, so no true neighbour is missed.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tiles import Hits, TileSizes, top_k_indices, search_in_tiles

MAX_CODE = 127
TILE_CELLS = 1 << 20
# Allows for rounding error in the single-precision scales and sums.
ROUNDING_TOLERANCE = 1e-5


def nearest_by_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    tiling: TileSizes = TileSizes(),
) -> DataFrame:
    """Return each query's `k` nearest candidates as `query_id`, `rank`, `vec_id` and a double-precision cosine `score`.

    Self-matches are excluded, and ties go to the smaller id. A query gets fewer than `k` rows if there are too few
    candidates. Null, empty and zero vectors, vectors with a null or non-finite component, and rows with a null id are
    ignored; duplicate ids count once. The result is empty if there are no queries or no candidates.
    """
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return search_in_tiles(
        queries, candidates, k, _search_block, "double", is_nonzero, tiling
    )


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as `codes * scales`, with the norm of each quantisation error in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / MAX_CODE
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1, keepdims=True)
    return QuantisedVectors(codes, scales.astype(np.float32), errors.astype(np.float32))


def cosine_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's cosine similarity, using the Cauchy-Schwarz inequality."""
    # Use floats for fast matrix multiplication, with enough precision to keep the integer dot products exact.
    dtype = np.float32 if queries.codes.shape[1] * MAX_CODE**2 < 2**24 else np.float64
    estimates = (
        (queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T)
        * queries.scales
        * candidates.scales.T
    )
    margins = (
        queries.errors + ROUNDING_TOLERANCE + (1 + queries.errors) * candidates.errors.T
    )
    return estimates - margins, estimates + margins


def _search_block(
    queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int
) -> Hits:
    queries, vectors = _rescale_vectors(queries), _rescale_vectors(vectors)
    quantised_queries = quantise(queries)
    heaps = [[(-np.inf, 0)] * k for _ in queries]
    thresholds = np.full(len(queries), -np.inf)
    tile_width = max(k + 1, TILE_CELLS // max(1, len(queries)))
    for start in range(0, len(vectors), tile_width):
        lower, upper = cosine_bounds(
            quantised_queries, quantise(vectors[start : start + tile_width])
        )
        is_self_match = own[:, None] == start + np.arange(lower.shape[1])
        lower[is_self_match] = -np.inf
        if lower.shape[1] >= k:
            thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        query_indices, vector_indices = np.nonzero(
            (upper >= thresholds[:, None]) & ~is_self_match
        )
        vector_indices = vector_indices + start
        cosines = _paired_cosines(queries, vectors, query_indices, vector_indices)
        top_k = top_k_indices(query_indices, vector_indices, cosines, k)
        for query_index, vector_index, cosine in zip(
            query_indices[top_k].tolist(),
            vector_indices[top_k].tolist(),
            cosines[top_k].tolist(),
        ):
            heapq.heappushpop(heaps[query_index], (cosine, -vector_index))
        thresholds = np.maximum(thresholds, [heap[0][0] for heap in heaps])
    results = np.array(heaps).reshape(len(queries), k, 2)
    is_hit = results[:, :, 0] > -np.inf
    return (
        np.nonzero(is_hit)[0],
        -results[is_hit][:, 1].astype(int),
        pa.array(results[is_hit][:, 0]),
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _paired_cosines(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_indices: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Compute each pair's cosine independently, so identical vectors get identical scores in every tile."""
    cosines = np.empty(len(query_indices))
    batch_size = max(1, TILE_CELLS // queries.shape[1])
    for start in range(0, len(query_indices), batch_size):
        query_batch = queries[query_indices[start : start + batch_size]]
        vector_batch = vectors[vector_indices[start : start + batch_size]]
        norm_products = np.linalg.norm(query_batch, axis=1) * np.linalg.norm(
            vector_batch, axis=1
        )
        cosines[start : start + batch_size] = (query_batch * vector_batch).sum(
            axis=1
        ) / norm_products
    return cosines
