"""Tiled vector search, in which each task compares one block of queries with one block of candidates."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import flatten_lists, offsets_within_segments, find_run_bounds

Hits = tuple[np.ndarray, np.ndarray, pa.Array]
TileSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, int], Hits]
"""Takes queries, candidates sorted by id, each query's self-match index (or -1) and k.
Returns query indices, candidate indices and scores."""


@dataclass(frozen=True)
class TileSizes:
    """Approximate query and candidate rows per task. Larger blocks reduce replication without changing results."""

    query_rows: int = 8_192
    candidate_rows: int = 65_536


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search: TileSearch,
    score_type: str,
    is_valid: Column,
    tiling: TileSizes,
) -> DataFrame:
    """Return each query's top `k` hits across all tiles as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Only rows that have a non-null id and all-finite components and
    that satisfy `is_valid` are used. Duplicate ids keep the smallest vector, and shorter vectors are zero-padded.
    Ties go to the smaller id.
    """
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(1, math.ceil(queries.count() / tiling.query_rows))
    candidate_blocks = math.ceil(
        max(candidates.count() / tiling.candidate_rows, parallelism / query_blocks)
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)

    def group_by_tile(
        df: DataFrame, blocks: int, stride: int, other_blocks: int, other_stride: int
    ):
        valid_rows = df.filter(F.col("vec_id").isNotNull() & is_finite & is_valid)
        vectors = valid_rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
            F.min("embedding").alias("vector")
        )
        first_tile = F.pmod(F.xxhash64("id"), F.lit(blocks)) * stride
        tiles = F.sequence(
            first_tile,
            first_tile + (other_blocks - 1) * other_stride,
            F.lit(other_stride),
        )
        return vectors.withColumn("tile", F.explode(tiles)).groupBy("tile")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("id")
        query_ids = query_table["id"].to_numpy()
        candidate_ids = candidate_table["id"].to_numpy()
        self_indices = np.where(
            np.isin(query_ids, candidate_ids),
            np.searchsorted(candidate_ids, query_ids),
            -1,
        )
        query_indices, candidate_indices, scores = search(
            *_to_matrices(query_table["vector"], candidate_table["vector"]),
            self_indices,
            k,
        )
        return pa.table(
            {
                "query_id": query_ids[query_indices],
                "vec_id": candidate_ids[candidate_indices],
                "score": scores,
            }
        )

    hits = (
        group_by_tile(queries, query_blocks, candidate_blocks, candidate_blocks, 1)
        .cogroup(
            group_by_tile(
                candidates, candidate_blocks, 1, query_blocks, candidate_blocks
            )
        )
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def top_k_indices(
    queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` hits, ordered by query and rank."""
    order = np.lexsort((candidates, -scores, queries))
    return order[offsets_within_segments(find_run_bounds(queries[order])) < k]


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    flattened = [flatten_lists(column.combine_chunks()) for column in columns]
    width = max(np.diff(bounds).max(initial=1) for _, bounds in flattened)
    matrices = [np.zeros((len(bounds) - 1, width)) for _, bounds in flattened]
    for matrix, (components, bounds) in zip(matrices, flattened):
        matrix[np.arange(width) < np.diff(bounds)[:, None]] = components
    return matrices
