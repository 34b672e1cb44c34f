"""Storage for a tokenised corpus in Parquet list columns, optimised for selective reads.

`<path>/tokens` has one row per document and one file per shard of consecutive document ids. Row groups and pages are
small and carry statistics and page indexes, so a filter on `doc_id` or on a token offset skips all but a few pages,
and reading lengths or metadata never scans the token ids. `<path>/manifest` has one row per shard with its global token
offset. It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.words import ArrayFunction, bounds_from_sizes, slice_batches

TOKEN_SCHEMA = "shard_start long, shard_end long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class StoreLayout:
    """Parquet layout options. Dictionary `encoding` suits natural text; delta suits increasing or repeated ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            # Version 2 pages store integers as bit-packed deltas when dictionary encoding is disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary widely, so the writer must check the page size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_store(
    documents: DataFrame,
    path: str,
    encode: ArrayFunction,
    metadata: Sequence[str] = (),
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Tokenise each text in full and write a new store in ascending `doc_id` order.

    The `metadata` columns are stored in a struct of that name. A null or empty text encodes to just the end token. Null
    ids sort first, and rows with duplicate ids are all kept, ordered by text hash. Empty input gives an empty store.
    Texts are sorted before encoding, so token ids are written once and never shuffled.
    """
    spark = documents.sparkSession
    sort_keys = "doc_id", F.xxhash64("text")
    projected = documents.select(
        "doc_id", "text", *([F.struct(*metadata).alias("metadata")] if metadata else [])
    )
    shards = (
        projected.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
    )
    schema = StructType(
        [*shards.drop("text").schema, *StructType.fromDDL(TOKEN_SCHEMA)]
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in slice_batches(batches):
            ids = encode(batch["text"])
            bounds = offset + bounds_from_sizes(ids.value_lengths().to_numpy())
            offset = bounds[-1]
            starts = bounds[:-1]
            ends = bounds[1:]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, starts, ends, ends - starts, ids],
                schema.names,
            )

    shards.mapInArrow(encode_shard, schema).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    shard_totals = (
        spark.read.parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    )
    shard_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_totals.withColumn("tokens_before", shard_offset).write.parquet(
        f"{path}/manifest"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, optional `metadata`, `n_tokens`, `token_ids` and global token offset `start`."""
    return _with_global_offsets(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/manifest")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the documents that overlap the global token range [`start`, `end`), sliced to that range."""
    manifest = spark.read.parquet(f"{path}/manifest")
    shard = F.col("shard")
    shard_offset = F.col("tokens_before")
    overlapping_shards = manifest.filter(
        (shard_offset < end)
        & (shard_offset + F.col("tokens") > start)
        & F.lit(start < end)
    )
    first_shard, last_shard, first_offset, last_offset = (
        overlapping_shards.agg(
            F.min(shard), F.max(shard), F.min(shard_offset), F.max(shard_offset)
        )
        .fillna(-1)
        .first()
    )
    after_start = (shard > first_shard) | (shard == first_shard) & (
        F.col("shard_end") > start - first_offset
    )
    before_end = (shard < last_shard) | (shard == last_shard) & (
        F.col("shard_start") < end - last_offset
    )
    documents = _with_global_offsets(
        spark.read.parquet(f"{path}/tokens").filter(after_start & before_end), manifest
    )
    slice_start = F.greatest("start", F.lit(start))
    slice_length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    token_slice = F.slice(
        "token_ids",
        (slice_start - F.col("start") + 1).cast("int"),
        slice_length.cast("int"),
    )
    return documents.withColumns(
        {"token_ids": token_slice, "start": slice_start, "n_tokens": slice_length}
    )


def _with_global_offsets(tokens: DataFrame, manifest: DataFrame) -> DataFrame:
    # The manifest has one small row per write task, so it is safe to broadcast.
    joined = tokens.join(
        F.broadcast(manifest.select("shard", "tokens_before")), "shard"
    )
    start = F.col("tokens_before") + F.col("shard_start")
    return joined.withColumn("start", start).drop(
        "shard", "shard_start", "shard_end", "tokens_before"
    )
