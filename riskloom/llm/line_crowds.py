"""Block-wise verification of lines in hot LSH buckets, without materialising candidate pairs as rows.

Lines that share a passage or template all overlap but are not necessarily near-duplicates. Each hot bucket is split
into blocks, and every pair of blocks forms a tile. A task receives each line once for all its tiles, skips pairs it has
already connected, and returns only edges that merge components. Lines that collide in several bands are verified only
in the first.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.edit_distance import similar_pair_mask
from riskloom.llm.line_grams import (
    BANDS,
    ENTRY_DTYPE,
    extract_band,
    band_values,
    find_candidate_pairs,
    build_entries,
)
from riskloom.llm.rows import bloom_prefilter, stored
from riskloom.llm.words import SLICE_BYTES, ArrayFunction, map_texts

BLOCK_LINES = 512
TASK_BYTES = 32 << 20


def find_hot_bucket_edges(
    members: DataFrame,
    lines: DataFrame,
    attach_text: Callable[[DataFrame], DataFrame],
    normalise: ArrayFunction,
    min_similarity: float,
) -> DataFrame:
    """Return enough edges (line numbers `one`, `other`) to connect all groups with similar pairs in hot buckets.

    `members` has the line's `number`, its `bucket` and that bucket's `members` count. `lines` has signatures and a
    `group` column. `attach_text` adds the `wording` column to rows with a `place`.
    """
    num_blocks = F.ceil(F.col("members") / BLOCK_LINES)
    block = F.pmod(F.xxhash64("number"), num_blocks)

    def assign_tile(other_block: Column) -> Column:
        tile = F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        )
        return F.struct(
            tile.alias("tile"),
            extract_band("bucket").alias("band"),
            F.sign(block - other_block).alias("side"),
        )

    tiles = F.flatten(
        F.collect_list(F.transform(F.sequence(F.lit(0), num_blocks - 1), assign_tile))
    ).alias("seats")
    tiled_df = stored(
        bloom_prefilter(lines, members, "number").join(
            members.groupBy("number").agg(tiles), "number"
        )
    )
    (total_bytes,) = tiled_df.agg(
        F.sum(F.size("seats").cast("long") * (F.col("length") + ENTRY_DTYPE.itemsize))
    ).first()
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / TASK_BYTES),
    )

    def get_partition(assignment: Column) -> Column:
        return F.pmod(assignment["tile"], F.lit(num_partitions)).cast("int")

    raw_texts = attach_text(tiled_df.select("place").distinct())
    texts = raw_texts.select(
        "place", map_texts(normalise, "string", "wording").alias("text")
    )
    task_df = tiled_df.join(texts, "place").withColumn(
        "task", F.explode(F.array_distinct(F.transform("seats", get_partition)))
    )
    task_df = task_df.withColumn(
        "seats", F.filter("seats", lambda x: get_partition(x) == F.col("task"))
    ).drop("place")
    find_edges = partial(_find_tile_edges, min_similarity=min_similarity)
    return task_df.repartitionById(num_partitions, "task").mapInArrow(
        find_edges, "one long, other long"
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], min_similarity: float
) -> Iterator[pa.RecordBatch]:
    if not (all_batches := list(batches)):
        return
    lines = pa.concat_batches(all_batches)
    line_ids, (_, groups) = lines["number"].to_numpy(), np.unique(
        lines["group"], return_inverse=True
    )
    for pairs in _first_collision_pairs(lines, min_similarity):
        pairs = pairs[:, groups[pairs[0]] != groups[pairs[1]]]
        line_idx, local_pairs = np.unique(pairs, return_inverse=True)
        pairs = pairs[
            :,
            similar_pair_mask(
                lines["text"].take(line_idx), local_pairs, min_similarity
            ),
        ]
        is_forest_edge, roots = _spanning_forest(groups[pairs], len(lines))
        groups = roots[groups]
        edges = line_ids[pairs[:, is_forest_edge]]
        yield pa.record_batch([edges.max(axis=0), edges.min(axis=0)], ["one", "other"])


def _first_collision_pairs(
    lines: pa.RecordBatch, min_similarity: float
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs of all tiles, skipping those that collide in an earlier band.

    Each chunk is a (2, n) array of line indices covering a bounded amount of text.
    """
    line_idx = lines["seats"].value_parent_indices().to_numpy()
    tiles, bands, sides = (
        field.to_numpy() for field in lines["seats"].flatten().flatten()
    )
    buckets = (
        lines["gram"].to_numpy()[line_idx] << 32
        | np.unique(tiles, return_inverse=True)[1]
    )
    entries = build_entries(lines, line_idx, buckets)
    band_keys = band_values(lines, range(BANDS))
    order, chunks = find_candidate_pairs(entries, min_similarity)
    pending, pending_chars = [], 0
    for pairs in chunks:
        left, right = order[pairs]
        is_first_band = (
            band_keys[line_idx[left]] == band_keys[line_idx[right]]
        ).argmax(axis=1) == bands[left]
        entry_pairs = order[pairs[:, is_first_band & (sides[left] + sides[right] == 0)]]
        pending.append(line_idx[entry_pairs])
        if (
            pending_chars := pending_chars + entries["length"][entry_pairs].sum()
        ) > SLICE_BYTES:
            yield np.hstack(pending)
            pending, pending_chars = [], 0
    if pending:
        yield np.hstack(pending)


def _spanning_forest(
    edges: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find over the edges in order. Return a mask of those that merge components, and each node's root."""
    parents, is_forest_edge = np.arange(num_nodes), np.zeros(edges.shape[1], bool)

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for i, endpoints in enumerate(edges.T.tolist()):
        low, high = sorted(map(find_root, endpoints))
        parents[high], is_forest_edge[i] = low, low != high
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return is_forest_edge, parents
