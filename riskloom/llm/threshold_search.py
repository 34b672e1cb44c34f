"""Exact top-k by inner product with the threshold algorithm (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms
for Middleware", 2001)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tiles import Hits, TileSizes, top_k_indices, search_in_tiles

ROWS_PER_STEP = 512
MAX_EXACT_FLOAT_INT = 2**53
MAX_SCORE = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    tiling: TileSizes = TileSizes(),
) -> DataFrame:
    """Each query's `k` highest integer inner products, after turning every component x into floor(scale * x).

    The result has `query_id`, `rank`, `vec_id` and `score`. A query never finds its own id, gets fewer rows if there
    are fewer candidates, and ties go to the smaller id. Null vectors, those with a null or non-finite component, and
    rows without an id take no part; a repeated id counts once. A score beyond 64 bits becomes the nearest that fits.
    Without queries or candidates the result is empty.
    """

    def search(
        query_matrix: np.ndarray,
        candidate_matrix: np.ndarray,
        self_indices: np.ndarray,
        k: int,
    ) -> Hits:
        rows, scores, _ = threshold_top_k(
            *_floor_matrices(query_matrix * scale, candidate_matrix * scale),
            self_indices,
            k
        )
        is_hit = scores > -math.inf
        clamped_scores = [
            max(-MAX_SCORE - 1, min(int(score), MAX_SCORE)) for score in scores[is_hit]
        ]
        return np.nonzero(is_hit)[0], rows[is_hit], pa.array(clamped_scores, pa.int64())

    is_finite_when_scaled = F.forall(
        "embedding",
        lambda component: F.abs(component.cast("double")) * scale < math.inf,
    )
    return search_in_tiles(
        queries, candidates, k, search, "long", is_finite_when_scaled, tiling
    )


def threshold_top_k(
    queries: np.ndarray, vectors: np.ndarray, self_indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` row indices, their scores (padded with -inf) and the number of rows scored.

    Each dimension's sorted list is scanned in descending order for non-negative query components and in ascending
    order for negative ones, and each new row is scored in full. The values at the current depth give an upper bound on
    the score of any unseen row. A query stops once that bound is strictly below its kth score, since an unseen row
    could still win a tie. All queries share one scan, so that scoring is a matrix product.
    """
    ascending = np.argsort(vectors, axis=0)
    descending = ascending[::-1]
    dimensions = np.arange(vectors.shape[1])
    best_rows = np.full((len(queries), k), -1)
    best_scores = np.full((len(queries), k), -math.inf, queries.dtype)
    active = np.arange(len(queries))
    seen = np.zeros(len(vectors), bool)
    num_scored = np.zeros(len(queries), int)
    step = max(1, ROWS_PER_STEP // (2 * len(dimensions)))
    for depth in range(0, len(vectors), step):
        highest = vectors[descending[depth], dimensions]
        lowest = vectors[ascending[depth], dimensions]
        upper_bounds = np.maximum(
            queries[active] * highest, queries[active] * lowest
        ).sum(axis=1)
        active = active[upper_bounds >= best_scores[active, -1]]
        if not len(active) or seen.all():
            break
        from_top = descending[depth : depth + step, (queries[active] >= 0).any(axis=0)]
        from_bottom = ascending[depth : depth + step, (queries[active] < 0).any(axis=0)]
        scanned_rows = np.union1d(from_top, from_bottom)
        new_rows = scanned_rows[~seen[scanned_rows]]
        if not len(new_rows):
            continue
        seen[new_rows] = True
        num_scored[active] += len(new_rows)
        scores = np.where(
            self_indices[active, None] == new_rows,
            -math.inf,
            queries[active] @ vectors[new_rows].T,
        )
        best_rows[active], best_scores[active] = _merge_top_k(
            best_rows[active], best_scores[active], new_rows, scores
        )
    return best_rows, best_scores, num_scored


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
):
    k = rows.shape[1]
    rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    scores = np.hstack([scores, new_scores])
    shortlist = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    top_indices = top_k_indices(shortlist[0], rows[shortlist], scores[shortlist], k)
    return rows[shortlist][top_indices].reshape(-1, k), scores[shortlist][
        top_indices
    ].reshape(-1, k)


def _floor_matrices(*matrices: np.ndarray) -> list[np.ndarray]:
    """Floor the matrices, returning doubles if every inner product stays exact and Python integers otherwise."""
    floored = [np.floor(matrix) for matrix in matrices]
    score_bound = (
        math.prod(int(np.abs(matrix).max(initial=0)) for matrix in floored)
        * floored[0].shape[1]
    )
    return (
        floored
        if score_bound < MAX_EXACT_FLOAT_INT
        else [np.frompyfunc(int, 1, 1)(matrix) for matrix in floored]
    )
