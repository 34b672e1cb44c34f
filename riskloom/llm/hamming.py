"""Exact self-join of 64-bit fingerprints on Hamming distance.

Pigeonhole: when split into d + 1 segments, two fingerprints within d bits match on at least one whole segment, so they
share that segment's bucket. The same applies recursively to a bucket's unfixed bits, which allows hot buckets to be
split without missing any pairs.

Pigeonring (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018): with the m segments
arranged in a ring, there is also a starting segment from which every chain of l segments differs in at most l * d / m
bits. A candidate is pruned before the full check if a chain starting at its bucket's segment exceeds that threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import contract_to_stars
from riskloom.llm.rows import spread_join, stored
from riskloom.llm.words import (
    bounds_from_sizes,
    offsets_within_segments,
    segment_ids,
    segment_sum,
)

ALL_BITS = -1
MAX_PENDING_EDGES = 1_000_000
BUCKET_COLUMNS = ["start", "fixed", "bits"]


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the SimHash of each run of unsigned hashes: the bits set in over half of them, as a signed integer."""
    # Sum at most 255 hashes at a time, so each byte of a 64-bit sum can count one bit position without overflowing.
    run_chunk_bounds = bounds_from_sizes(-(-np.diff(bounds) // 255))
    chunk_bounds = np.append(
        bounds[segment_ids(run_chunk_bounds)]
        + 255 * offsets_within_segments(run_chunk_bounds),
        len(hashes),
    )
    fingerprints = np.zeros((len(bounds) - 1, 8), np.uint8)
    for bit in range(8):
        sums = segment_sum(
            (hashes >> bit) & np.uint64(0x0101010101010101), chunk_bounds
        )
        prefix_sums = np.cumulative_sum(
            sums.view(np.uint8).reshape(-1, 8),
            axis=0,
            dtype=np.int64,
            include_initial=True,
        )
        fingerprints |= (
            2 * np.diff(prefix_sums[run_chunk_bounds], axis=0)
            > np.diff(bounds)[:, None]
        ).astype(np.uint8) << bit
    return fingerprints.view(np.int64).ravel()


def split_bits(mask: int, num_parts: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask into consecutive submasks of nearly equal size."""
    values = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if mask & value
    ]
    return [
        sum(values[len(values) * i // num_parts : len(values) * (i + 1) // num_parts])
        for i in range(num_parts)
    ]


def _bit_counts(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


@dataclass(frozen=True)
class PigeonringFilter:
    """Candidate filter for a Hamming distance of at most `max_distance`.

    Checks chains of up to `chain_length` segments. A `chain_length` of 1 is plain pigeonhole filtering.
    """

    max_distance: int
    chain_length: int

    @property
    def parts(self) -> int:
        return self.max_distance + 1

    def chains(self, start: int) -> list[tuple[int, int]]:
        """Return the bit mask and distance threshold of each chain that begins at segment `start`."""
        segments = split_bits(ALL_BITS, self.parts)
        masks = accumulate((segments[start:] + segments[:start])[: self.chain_length])
        return [
            (mask, length * self.max_distance // self.parts)
            for length, mask in enumerate(masks, 1)
        ]

    def pairs(
        self, fingerprints: np.ndarray, start: int, fixed_mask: int
    ) -> Iterator[np.ndarray]:
        """Yield pairs within `max_distance` that match on `fixed_mask` and whose first viable chain is at `start`."""
        chains = [self.chains(segment) for segment in range(start + 1)]
        free_masks = split_bits(~fixed_mask, self.parts)
        for i, free_mask in enumerate(free_masks):
            for left, right in _pairs_matching_on_mask(
                fingerprints, fixed_mask | free_mask
            ):
                diff_bits = left ^ right
                for mask, threshold in [
                    *chains[start][1:],
                    (ALL_BITS, self.max_distance),
                ]:
                    within_threshold = _bit_counts(diff_bits & mask) <= threshold
                    left, diff_bits = (
                        left[within_threshold],
                        diff_bits[within_threshold],
                    )
                for prior_chain in [
                    *chains[:start],
                    *([(mask, 0)] for mask in free_masks[:i]),
                ]:
                    is_new = np.any(
                        [
                            _bit_counts(diff_bits & mask) > threshold
                            for mask, threshold in prior_chain
                        ],
                        axis=0,
                    )
                    left, diff_bits = left[is_new], diff_bits[is_new]
                yield np.stack([left, left ^ diff_bits])


def _pairs_matching_on_mask(
    fingerprints: np.ndarray, mask: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs that match on `mask` by sorting on the masked bits and pairing at offsets 1, 2, etc."""
    sorted_fingerprints = fingerprints[np.argsort(fingerprints & mask)]
    keys = np.append(sorted_fingerprints & mask, ~(sorted_fingerprints[-1:] & mask))
    indices = np.arange(len(sorted_fingerprints))
    offset = 1
    while len(indices := indices[keys[indices] == keys[indices + offset]]):
        yield sorted_fingerprints[indices], sorted_fingerprints[indices + offset]
        offset += 1


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    ring: PigeonringFilter,
    spanning: bool = False,
    bucket_rows: int = 50_000,
    task_rows: int = 500_000,
) -> DataFrame:
    """Return the fingerprint pairs (`one`, `other`) within `ring.max_distance` bits of each other.

    The input must be materialised and unique on `fingerprint`. A pair may appear in either order, and may be duplicated
    across the sub-buckets of a split bucket. With `spanning`, each task returns only enough edges to preserve the
    connected components, fewer than its number of fingerprints. Buckets hold at most `bucket_rows` rows, and each task
    processes about `task_rows` rows.
    """
    spark = fingerprints.sparkSession
    entries, num_entries = _assign_buckets(fingerprints, ring, bucket_rows)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_entries / task_rows)
    )

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = (
            pa.Table.from_batches(batches)
            .group_by(["start", "fixed"])
            .aggregate([("fingerprint", "list")])
        )
        pending = [np.empty((2, 0), np.int64)]
        num_pending = 0
        for start, fixed_mask, members in zip(
            grouped["start"].to_pylist(), grouped["fixed"].to_pylist(), grouped[2]
        ):
            for pairs in ring.pairs(members.values.to_numpy(), start, fixed_mask):
                pending.append(pairs)
                if (num_pending := num_pending + pairs.shape[1]) > MAX_PENDING_EDGES:
                    if not spanning:
                        yield pa.record_batch(
                            list(np.hstack(pending)), ["one", "other"]
                        )
                    pending = [
                        (
                            contract_to_stars(np.hstack(pending))
                            if spanning
                            else pairs[:, :0]
                        )
                    ]
                    num_pending = 0
        edges = np.hstack(pending)
        yield pa.record_batch(
            list(contract_to_stars(edges) if spanning else edges), ["one", "other"]
        )

    task_entries = entries.select(
        "fingerprint",
        "start",
        "fixed",
        F.pmod(F.xxhash64(*BUCKET_COLUMNS), F.lit(num_tasks)).alias("task"),
    )
    return task_entries.groupBy("task").applyInArrow(find_pairs, "one long, other long")


def _assign_buckets(
    fingerprints: DataFrame, ring: PigeonringFilter, bucket_rows: int
) -> tuple[DataFrame, int]:
    """Return one row per (fingerprint, bucket) and the row count, splitting buckets until all fit in `bucket_rows`."""
    spark = fingerprints.sparkSession
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("fixed"))
    segments = F.posexplode(F.lit(split_bits(ALL_BITS, ring.parts)).cast("array<long>"))
    entries = fingerprints.select(
        "fingerprint", segments.alias("start", "fixed")
    ).withColumn("bits", masked_bits)
    assigned = entries.limit(0)
    num_entries = fingerprints.count() * ring.parts
    while True:
        hot_buckets = stored(
            entries.groupBy(*BUCKET_COLUMNS)
            .count()
            .filter(F.col("count") > bucket_rows)
        )
        # Safe to collect: there is one row per fixed-bit mask, so the size depends on split depth, not on input size.
        mask_counts = hot_buckets.groupBy("fixed").sum("count").collect()
        if not mask_counts:
            return assigned.unionByName(entries), num_entries
        num_entries += sum(count for _, count in mask_counts) * (ring.parts - 1)
        mask_splits = [
            (mask, mask | part)
            for mask, _ in mask_counts
            for part in split_bits(~mask, ring.parts)
        ]
        if any(mask == child_mask for mask, child_mask in mask_splits):
            raise ValueError(f"bucket_rows must be at least {2**ring.max_distance}")
        flagged = stored(
            spread_join(entries, hot_buckets, BUCKET_COLUMNS, "fingerprint", "left")
        )
        assigned = assigned.unionByName(
            flagged.filter(F.col("count").isNull()).drop("count")
        )
        entries = (
            flagged.filter(F.col("count").isNotNull())
            .join(
                F.broadcast(
                    spark.createDataFrame(mask_splits, "fixed long, finer long")
                ),
                "fixed",
            )
            .select("fingerprint", "start", F.col("finer").alias("fixed"))
            .withColumn("bits", masked_bits)
        )
