"""Block-wise verification of lines with similar fingerprints, without materialising candidate pairs as rows.

Any number of dissimilar lines can share a fingerprint, for example permutations of the same words. The lines of each
fingerprint are therefore split into pools: one per large, already connected group, and one for all remaining lines.
Pools are split into blocks of bounded size, and two pools are compared only if together they span multiple groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.edit_distance import find_spanning_pairs
from riskloom.llm.rows import spread_join, stored
from riskloom.llm.words import ArrayFunction, bounds_from_sizes, map_texts


def plan_block_pairs(
    lines: DataFrame, neighbours: DataFrame, block_characters: int
) -> tuple[DataFrame, DataFrame]:
    """Return the block pairs (`one`, `other`) to compare, and the `pool` and `blocks` count per fingerprint and group.

    `lines` has `fingerprint`, `group` and `characters` columns. `neighbours` lists pairs of similar fingerprints in
    both directions.
    """
    total_chars = F.sum("characters")
    pool_id = F.when(total_chars > block_characters, F.xxhash64("group")).otherwise(0)
    pool = F.struct("fingerprint", pool_id.alias("number")).alias("pool")
    group_pools = stored(
        lines.groupBy("fingerprint", "group").agg(total_chars.alias("characters"), pool)
    )
    pools = group_pools.groupBy("pool").agg(
        F.min("group").alias("low"),
        F.max("group").alias("high"),
        F.ceil(total_chars / block_characters).alias("blocks"),
    )

    def alias_pools(name: str) -> DataFrame:
        return pools.select(
            F.col("pool.fingerprint").alias(name), F.struct("*").alias(f"{name}_side")
        )

    left = F.col("one_side")
    right = F.col("other_side")
    has_multiple_groups = F.least(left["low"], right["low"]) < F.greatest(
        left["high"], right["high"]
    )
    pairs = neighbours.join(alias_pools("one"), "one").join(
        alias_pools("other"), "other"
    )
    pairs = stored(pairs.filter((left["pool"] <= right["pool"]) & has_multiple_groups))
    paired_pools = (
        pairs.select(F.inline(F.array(left, right))).select("pool", "blocks").distinct()
    )

    # These rows are small but expensive to process, so fix the partition count to prevent size-based coalescing.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    for name, side in ("one", left), ("other", right):
        exploded = pairs.withColumn(
            "number", F.explode(F.sequence(F.lit(0), side["blocks"] - 1))
        )
        block = F.struct(side["pool"].alias("pool"), "number")
        pairs = exploded.withColumn(name, block).repartition(
            num_partitions, "one", "other"
        )
    return pairs.filter(F.col("one") <= F.col("other")).select(
        "one", "other"
    ), group_pools.join(paired_pools, "pool")


def find_edges_between_groups(
    block_pairs: DataFrame,
    lines: DataFrame,
    normalise: ArrayFunction,
    min_similarity: float,
) -> DataFrame:
    """Return enough edges (`one`, `other`) to connect all groups that have similar lines in paired blocks.

    `lines` has `place`, `wording` and `group` columns, plus that group's `pool` and `blocks`.
    """
    block = F.struct(
        "pool", F.pmod(F.xxhash64("place"), "blocks").alias("number")
    ).alias("block")
    normalised = lines.select(
        block, "group", map_texts(normalise, "string", "wording").alias("text")
    )
    blocks = stored(
        normalised.groupBy("block").agg(
            F.collect_list(F.struct("group", "text")).alias("lines")
        )
    )
    tiles = block_pairs.join(blocks.toDF("one", "ones"), "one").join(
        blocks.toDF("other", "others"), "other"
    )
    schema = lines.select(
        F.col("group").alias("one"), F.col("group").alias("other")
    ).schema
    return tiles.select("ones", "others").mapInArrow(
        partial(_find_tile_edges, min_similarity=min_similarity), schema
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], min_similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = pa.concat_arrays(batch.columns)
        groups, texts = blocks.flatten().flatten()
        _, group_ids = np.unique(
            np.column_stack(groups.flatten()), axis=0, return_inverse=True
        )
        bounds = bounds_from_sizes(blocks.value_lengths().to_numpy()).tolist()
        block_slices = list(map(slice, bounds, bounds[1:]))
        edges = []
        for left, right in zip(block_slices, block_slices[len(batch) :]):
            tile_groups = np.append(group_ids[left], group_ids[right])
            pairs = find_spanning_pairs(
                texts[left].to_pylist(),
                texts[right].to_pylist(),
                tile_groups,
                min_similarity,
            )
            edges += [(left.start + i, right.start + j) for i, j in pairs]
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            [groups.take(indices) for indices in endpoints], ["one", "other"]
        )
