"""Pack documents into fixed-length sequences using the sum-of-squares algorithm (Csirik et al., "On the
Sum-of-Squares Algorithm for Bin Packing", 2006)."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.rows import unused_column_name, stored
from riskloom.llm.tokens import segment_crc32
from riskloom.llm.words import (
    ArrayFunction,
    bounds_from_sizes,
    flatten_lists,
    to_list_array,
    offsets_within_segments,
    segment_ids,
    slice_batches,
)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
NO_FIT = 1 << 30


def split_into_pieces(
    documents: DataFrame, encode: ArrayFunction, capacity: int, keep_ids: bool = True
) -> DataFrame:
    """Tokenise each text in full and split it into pieces of `capacity` tokens; the last piece may be shorter.

    Each piece has a `doc_id`, a `piece` index, a `start` offset in the document, `length` and `ids_crc32`, plus
    `token_ids` if `keep_ids` is true. A null or empty text yields one piece containing the end token id. Rows are
    split independently, even if their ids are null or duplicated.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, doc_bounds = flatten_lists(encode(batch["text"]))
            doc_piece_bounds = bounds_from_sizes(-(-np.diff(doc_bounds) // capacity))
            doc_index = segment_ids(doc_piece_bounds)
            piece_index = offsets_within_segments(doc_piece_bounds)
            split_points = np.append(
                doc_bounds[doc_index] + piece_index * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * capacity,
                "length": np.diff(split_points),
                "ids_crc32": segment_crc32(token_ids, split_points),
            }
            yield pa.record_batch(
                columns | {"token_ids": to_list_array(token_ids, split_points)}
                if keep_ids
                else columns
            )

    schema = f"{PIECE_SCHEMA}, token_ids array<int>" if keep_ids else PIECE_SCHEMA
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split_batches, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece from `split_into_pieces`. Empty input yields no sequences.

    Pieces are distributed round-robin into shards of about `shard_pieces` rows, so shards have similar length
    distributions and no skew. The assignment is materialised first to keep task retries deterministic. Each shard is
    packed twice, with `free_bins` set to the lower bound on its bin count and to 0; the packing with fewer sequences
    is kept.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard_col = unused_column_name(pieces)
    indexed = stored(
        pieces.withColumn(
            shard_col, F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
        )
    )
    num_shards = max(1, math.ceil(indexed.count() / shard_pieces))

    def pack_shard(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        packings = (
            sum_of_squares_packing(lengths, capacity, free_bins)
            for free_bins in (-(-lengths.sum() // capacity), 0)
        )
        bins, offsets = min(packings, key=lambda packing: packing[0].max())
        sequence_ids = bins * num_shards + table[shard_col][0].as_py()
        return (
            table.drop_columns(shard_col)
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    schema = StructType(
        [
            *indexed.drop(shard_col).schema,
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    return (
        indexed.withColumn(shard_col, F.pmod(shard_col, F.lit(num_shards)))
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.flatten("parts.token_ids").alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def sum_of_squares_packing(
    lengths: np.ndarray, capacity: int, free_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, greedily placing items longest first to minimise the sum of N(gap)^2.

    N(gap) is the number of open bins with that remaining capacity, excluding full bins. Ties go to the tightest fit.
    A new bin is a regular candidate until `free_bins` have been opened; after that, one is opened only if no open bin
    fits the item.
    """
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    gap_counts = np.zeros(capacity + 1, np.int32)
    bins_by_gap = defaultdict(list)
    num_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        # costs[i] is the change in the sum of squares if a gap of length + i shrinks to i; the last entry is a new bin.
        costs = np.where(gap_counts[length:] > 0, 1 - 2 * gap_counts[length:], NO_FIT)
        costs[-1] = 0 if num_bins < free_bins else NO_FIT // 2
        costs[1:] += 2 * gap_counts[1 : len(costs)] + 1
        new_gap = int(costs.argmin())
        gap = new_gap + length
        if gap == capacity:
            bins[item], num_bins = num_bins, num_bins + 1
        else:
            bins[item], offsets[item] = bins_by_gap[gap].pop(), capacity - gap
            gap_counts[gap] -= 1
        if new_gap:
            bins_by_gap[new_gap].append(bins[item])
            gap_counts[new_gap] += 1
    return bins, offsets
