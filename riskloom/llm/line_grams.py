"""MinHash LSH over character n-grams, to find candidate line pairs for edit-distance verification.

A line's signature holds `BINS` MinHash values from one-permutation hashing (Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing", 2017). Two lines match in a bin with probability equal to the Jaccard similarity J
of their n-grams. They collide if they match in all three bins of any band, which has a probability of about
1 - (1 - J^3)^BANDS. Changing a fifth of the words leaves J near 0.5, so such lines almost always collide. Small edits
scattered across a long line lower J further, so those pairs can be missed. Buckets are never capped or sampled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import FILTER_CELLS, spread_join, stored, materialize_result
from riskloom.llm.words import (
    ArrayFunction,
    bounds_from_sizes,
    code_points,
    offsets_within_segments,
    segment_ids,
    find_consecutive_duplicates,
    find_run_bounds,
    splitmix64,
    slice_batches,
    text_slices,
)

BINS = 128
BANDS = 64
BANDS_PER_PASS = 8
ZONES = 3
# Line length range per n-gram size. Long lines in the same language share most short n-grams, so they need longer ones.
NGRAM_LENGTH_RANGES = {
    2: (0, 20),
    3: (20, 60),
    4: (60, 250),
    5: (250, 1_000),
    6: (1_000, 4_000),
    8: (4_000, math.inf),
}
# Jaccard similarity that unrelated lines rarely reach at these n-gram sizes.
CHANCE_OVERLAP = 0.18
HASH_SLICE_BYTES = 128 << 10
# Target entries per shard. A task processes up to `SHARDS_PER_TASK` shards sequentially to amortise its startup cost.
TASK_ENTRIES = 250_000
SHARDS_PER_TASK = 3
PAIRS_PER_BATCH = 1 << 12
# A bucket is hot if it has more than this many candidate pairs per paired line.
HOT_BUCKET_PAIRS = 2
# A sketch holds the low nibble of each bin, packed two per byte.
ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "i8"),
        ("number", "i8"),
        ("group", "i8"),
        ("length", "i4"),
        ("sketch", f"V{BINS // 2}"),
    ]
)
# A block packs many lines into one row. Each byte of high nibbles is a column, so a pass reads only those of its bands.
BLOCK_DTYPES = {
    "gram": np.dtype("u1"),
    **{name: ENTRY_DTYPE[name] for name in ENTRY_DTYPE.names[1:]},
}
HIGH_NIBBLE_COLUMNS = [f"high{byte}" for byte in range(BINS // 2)]
# Packing lines into blocks is only worthwhile above this many passes.
UNPACKED_PASSES = 8

# One array per field of `ENTRY_DTYPE`, or of a block.
Entries = dict[str, np.ndarray]
HotBucketLinker = Callable[[DataFrame, DataFrame], DataFrame]

# One fixed pseudorandom permutation of all bins per bin.
_SHUFFLED_BINS = np.argsort(splitmix64(np.arange(BINS * BINS)).reshape(BINS, BINS))
_BAND_BINS = _SHUFFLED_BINS[:, : BINS - BINS % 3].reshape(-1, 3)[:BANDS]


def build_line_signatures(
    lines: DataFrame, normalise: ArrayFunction, min_similarity: float
) -> DataFrame:
    """Compute a `length`, `signature` and unique `number` per line (`place`, `text`) and n-gram size (`gram`).

    A pair is compared at the n-gram size of its shorter line, so a line near a range boundary gets a row for each size.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = normalise(batch["text"])
            lengths = pc.utf8_length(texts).to_numpy()
            for size, (min_length, max_length) in NGRAM_LENGTH_RANGES.items():
                (indices,) = np.nonzero(
                    (lengths >= min_length) & (lengths * min_similarity < max_length)
                )
                if len(selected := texts.take(indices)):
                    rows = np.vstack(
                        [
                            compute_signatures(selected[chunk], size)
                            for chunk in text_slices(selected, HASH_SLICE_BYTES)
                        ]
                    )
                    columns = [
                        np.full(len(rows), size),
                        lengths[indices],
                        _pack_bytes(rows, np.arange(len(rows) + 1)),
                    ]
                    yield pa.record_batch(
                        [batch["place"].take(indices), *columns], names
                    )

    names = ["place", "gram", "length", "signature"]
    position_type = lines.schema["place"].dataType.simpleString()
    signatures = lines.select("place", "text").mapInArrow(
        hash_batches, f"place {position_type}, gram long, length int, signature binary"
    )
    return stored(signatures.withColumn("number", F.monotonically_increasing_id()))


def compute_signatures(texts: pa.Array, size: int) -> np.ndarray:
    """Compute MinHash signatures with one byte per text and bin.

    Repeated n-grams count as separate features, so repetitive text keeps its weight. Edits shift an n-gram only
    slightly, while in unrelated lines it can occur anywhere, so each n-gram is hashed with its positional zone. Zone
    boundaries vary by n-gram. The shortest lines do not use zones, because a single edit shifts their n-grams too far.
    """
    codes, bounds = code_points(
        pc.binary_join_element_wise(texts, "\n" * (size - 1), "")
    )
    ngrams, lengths = codes.copy(), np.diff(bounds)
    for lag in range(1, size):
        ngrams *= 0x200003
        ngrams[lag:] += codes[:-lag]
        ngrams[:lag] += codes[-lag:]
    ngrams = splitmix64(ngrams)
    ngrams >>= 25
    ngrams = ngrams.view(np.int64)
    text_ids = segment_ids(bounds)
    if size > min(NGRAM_LENGTH_RANGES):
        positions = (
            offsets_within_segments(bounds) * np.repeat(256 * ZONES / lengths, lengths)
        ).astype(np.int16)
        ngrams += positions + ngrams.astype(np.uint8) >> 8
    ngrams |= text_ids << 40
    ngrams.sort()
    duplicates, occurrences = find_consecutive_duplicates(ngrams)
    ngrams <<= 24
    ngrams[duplicates] |= occurrences
    hashes = (splitmix64(ngrams) >> 2).view(np.int64)
    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full(len(texts) * BINS, sentinel)
    np.minimum.at(min_hashes, text_ids * BINS + (hashes & BINS - 1), hashes)

    densified = min_hashes.copy()
    empty_idx = np.flatnonzero(min_hashes == sentinel)
    for source_bins in _SHUFFLED_BINS.T:
        bin_idx = empty_idx & BINS - 1
        densified[empty_idx] = fill_values = min_hashes[
            empty_idx - bin_idx + source_bins[bin_idx]
        ]
        if not len(empty_idx := empty_idx[fill_values == sentinel]):
            break
    return (densified // BINS).astype(np.uint8).reshape(-1, BINS)


def neighbouring_pairs(
    signed: DataFrame, groups: DataFrame, min_similarity: float
) -> DataFrame:
    """Return a few of the `overlapping_pairs` per line, enough to connect most of a large near-duplicate cluster."""
    return _search_in_passes(
        signed, groups, range(BANDS_PER_PASS), min_similarity, next_only=True
    )


def overlapping_pairs(
    signed: DataFrame,
    groups: DataFrame,
    min_similarity: float,
    link_crowds: HotBucketLinker | None = None,
) -> DataFrame:
    """Return the positions (`one`, `other`) of all candidate line pairs not yet connected in `groups`.

    If `link_crowds` is given, pairs in hot buckets are not materialised. It is called with the hot buckets' members and
    all lines, and the pairs of line numbers it returns are used instead.
    """
    return _search_in_passes(
        signed,
        groups,
        range(BANDS),
        min_similarity,
        next_only=False,
        link_crowds=link_crowds,
    )


def _search_in_passes(
    signed: DataFrame,
    groups: DataFrame,
    bands: range,
    min_similarity: float,
    next_only: bool,
    link_crowds: HotBucketLinker | None = None,
) -> DataFrame:
    """Search the bands in multiple passes, so that only one pass's shuffle files exist at a time.

    For large inputs, a pass covers as many bands as fit a byte budget equal to the total character count, and at least
    one. When lines are packed into blocks, their signatures count towards that budget.
    """
    grouped = _with_groups(signed, groups)
    num_rows, total_chars = signed.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    use_blocks = len(_plan_passes(bands, num_rows, total_chars)) > UNPACKED_PASSES
    passes = _plan_passes(
        bands, num_rows, total_chars - num_rows * BINS if use_blocks else total_chars
    )
    search = partial(
        _search,
        min_similarity=min_similarity,
        next_only=next_only,
        crowds=bool(link_crowds),
    )

    def run_passes() -> DataFrame:
        lines = stored(_pack_blocks(grouped)) if use_blocks else grouped
        candidates = reduce(
            DataFrame.union,
            [search(lines, num_rows, pass_bands) for pass_bands in passes],
        )
        return candidates.distinct() if link_crowds else candidates

    candidates = materialize_result(signed.sparkSession, run_passes)
    pairs = candidates.dropna(subset="other").select("one", "other")
    members = candidates.dropna(subset="bucket").select(
        F.col("one").alias("number"), "bucket", "members"
    )
    if link_crowds and not members.isEmpty():
        pairs = pairs.union(
            materialize_result(
                signed.sparkSession, partial(link_crowds, members, grouped)
            )
        )
    return _resolve_positions(pairs, signed)


def _plan_passes(bands: range, rows: int, size: int) -> list[range]:
    max_entries = max(size // ENTRY_DTYPE.itemsize, BANDS_PER_PASS * TASK_ENTRIES)
    step = max(1, max_entries // max(rows, 1))
    return [bands[start : start + step] for start in range(0, len(bands), step)]


def _with_groups(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each line's `group`. Most lines are ungrouped, so a broadcast prefilter lets them skip the shuffle join."""
    cell = F.pmod(F.hash("place"), F.lit(FILTER_CELLS)).alias("cell")
    components = groups.withColumnRenamed("node", "place")
    lines = signed.select("*", cell)
    occupied_cells = F.broadcast(stored(components.select(cell).distinct()))
    joined = stored(
        lines.join(occupied_cells, "cell", "left_semi").join(
            components, "place", "left"
        )
    )
    lines = joined.unionByName(
        lines.join(occupied_cells, "cell", "left_anti"), allowMissingColumns=True
    )
    group = F.xxhash64(F.coalesce("component", "place")).alias("group")
    return lines.select("number", "place", group, "gram", "length", "signature")


def _resolve_positions(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    pairs = stored(pairs.distinct())
    for join_key, other_key in ("one", "other"), ("other", "one"):
        joined = spread_join(
            pairs,
            signed.select(F.col("number").alias(join_key), "place"),
            [join_key],
            other_key,
        )
        pairs = stored(
            joined.withColumn(join_key, F.col("place")).select("one", "other")
        )
    return pairs


def _pack_blocks(lines: DataFrame) -> DataFrame:
    """Pack each batch of lines into one row, so each pass transfers a few large values instead of a row per line."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield pa.record_batch(
                {
                    name: _pack_bytes(field, np.array([0, len(field)]))
                    for name, field in block.items()
                }
            )

    schema = ", ".join(
        f"{name} binary" for name in [*BLOCK_DTYPES, *HIGH_NIBBLE_COLUMNS]
    )
    return lines.select("gram", "number", "group", "length", "signature").mapInArrow(
        pack, schema
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    """Yield each block's arrays from batches of either signature rows or packed blocks."""
    for batch in batches:
        if "signature" in batch.column_names:
            high_nibbles = _pack_low_nibbles(
                _unpack_bytes(batch["signature"]) >> 4
            ).reshape(-1, BINS // 2)
            yield _extract_entry_fields(batch) | dict(
                zip(HIGH_NIBBLE_COLUMNS, high_nibbles.T.copy())
            )
        else:
            for row in zip(*batch.columns):
                fields = zip(batch.column_names, row)
                yield {
                    name: np.frombuffer(value.as_buffer(), BLOCK_DTYPES.get(name, "u1"))
                    for name, value in fields
                }


def _search(
    lines: DataFrame,
    rows: int,
    bands: range,
    min_similarity: float,
    next_only: bool,
    crowds: bool,
) -> DataFrame:
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(rows * len(bands) / TASK_ENTRIES)
    num_partitions = parallelism * max(
        1, math.ceil(num_shards / (parallelism * SHARDS_PER_TASK))
    )
    num_shards = num_partitions * max(1, math.ceil(num_shards / num_partitions))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _iter_shards(batches):
            yield from _bucket_pairs(entries, min_similarity, next_only, crowds)

    fields = ", ".join(f"{name} binary" for name in ENTRY_DTYPE.names)
    unused_columns = [
        name
        for byte, name in enumerate(HIGH_NIBBLE_COLUMNS)
        if byte not in _BAND_BINS[bands] // 2
    ]
    lines = lines.drop("place", *unused_columns)
    # Sharding holds only one block in memory at a time, so the map stage needs fewer tasks.
    num_map_tasks = parallelism * math.ceil(
        num_partitions / (parallelism * SHARDS_PER_TASK)
    )
    sharded = lines.coalesce(num_map_tasks).mapInArrow(
        partial(_shard_entries, bands=bands, lots=num_shards), f"lot int, {fields}"
    )
    schema = "one long, other long, bucket long, members long"
    return stored(
        sharded.repartitionById(num_partitions, "lot").mapInArrow(search_shards, schema)
    )


def _shard_entries(
    batches: Iterator[pa.RecordBatch], bands: range, lots: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition one entry per line and band into `lots` shards, emitting one row per block and shard.

    Each field is a separate column, so shuffle compression can pass quickly over the incompressible sketches.
    """
    for block in _iter_blocks(batches):
        buckets = np.column_stack([_bucket_keys(block, band) for band in bands]).ravel()
        shard_ids, order = _sort_with_indices(
            ((splitmix64(buckets) >> 32) * lots >> 32).view(np.int64)
        )
        entries, bounds = _gather_entries(
            block, order // len(bands), buckets[order]
        ), find_run_bounds(shard_ids)
        fields = {
            name: _pack_bytes(entries[name], bounds) for name in ENTRY_DTYPE.names
        }
        yield pa.record_batch(
            {"lot": shard_ids[bounds[:-1]].astype(np.int32), **fields}
        )


def _bucket_keys(block: Entries, band: int) -> np.ndarray:
    """Pack each line's n-gram size, the band index and its `band_values` into one integer key."""
    low_nibbles = block["sketch"].view(np.uint8).reshape(-1, BINS // 2)
    buckets = np.zeros((len(low_nibbles), 8), np.uint8)
    for i, bin_idx in enumerate(_BAND_BINS[band].tolist()):
        byte, shift = bin_idx // 2, 4 * (bin_idx % 2)
        buckets[:, i] = (
            block[HIGH_NIBBLE_COLUMNS[byte]] >> shift << 4
            | low_nibbles[:, byte] >> shift & 15
        )
    buckets[:, 3], buckets[:, 4] = band, block["gram"]
    return buckets.view("<i8").ravel()


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    """Yield the shuffled entries one shard at a time."""
    rows_by_shard = defaultdict(list)
    for batch in batches:
        for shard_id, *fields in zip(*batch.columns):
            rows_by_shard[shard_id.as_py()].append(
                [field.as_buffer() for field in fields]
            )
    for rows in rows_by_shard.values():
        yield {
            name: np.frombuffer(b"".join(field), ENTRY_DTYPE[name])
            for name, field in zip(ENTRY_DTYPE.names, zip(*rows))
        }


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys and return them with their original indices.

    When a key and its index fit in one integer they are sorted together, which is faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> 63 - index_bits:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def build_entries(
    lines: pa.RecordBatch, line_idx: np.ndarray, buckets: np.ndarray
) -> Entries:
    """Build one entry per element of `buckets`, from the line at the corresponding index in `line_idx`."""
    return _gather_entries(_extract_entry_fields(lines), line_idx, buckets)


def _gather_entries(
    fields: Entries, line_idx: np.ndarray, buckets: np.ndarray
) -> Entries:
    return {"bucket": buckets} | {
        name: fields[name].take(line_idx) for name in ENTRY_DTYPE.names[1:]
    }


def _extract_entry_fields(lines: pa.RecordBatch) -> Entries:
    fields = {
        name: lines[name].to_numpy().astype(dtype)
        for name, dtype in BLOCK_DTYPES.items()
        if name != "sketch"
    }
    return fields | {
        "sketch": _pack_low_nibbles(_unpack_bytes(lines["signature"])).view(
            ENTRY_DTYPE["sketch"]
        )
    }


def _pack_low_nibbles(bins: np.ndarray) -> np.ndarray:
    pairs = bins.view("<u2") & 0x0F0F
    return (pairs | pairs >> 4).astype(np.uint8)


def extract_band(bucket: str) -> Column:
    return F.shiftright(bucket, 24).bitwiseAND(255)


def band_values(lines: pa.RecordBatch, bands: range) -> np.ndarray:
    """Pack each band's three bins into one integer per line and band."""
    bins = _unpack_bytes(lines["signature"]).reshape(-1, BINS)
    low, middle, high = (
        bins[:, bin_idx].astype(np.int32) for bin_idx in _BAND_BINS[bands].T
    )
    return high << 16 | middle << 8 | low


def _unpack_bytes(rows: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the bytes of all rows."""
    _, offsets, data = rows.cast(pa.binary()).buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [rows.offset, rows.offset + len(rows)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def _pack_bytes(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of rows delimited by `bounds` into one binary value."""
    offsets = (bounds * rows[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (offsets, rows.view("u1")))],
    )


def _bucket_pairs(
    entries: Entries, min_similarity: float, next_only: bool, crowds: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the results of `find_candidate_pairs` as pairs of line numbers.

    If `crowds` is set, hot buckets instead yield each paired line once, with its `bucket` and the `members` count.
    """
    order, chunks = find_candidate_pairs(entries, min_similarity, next_only)
    line_ids = entries["number"]
    buckets = entries["bucket"][order]
    bounds = find_run_bounds(buckets)
    bucket_idx = segment_ids(bounds)
    sizes = np.diff(bounds)
    pair_counts = np.zeros_like(sizes)
    is_paired = np.zeros(len(order), bool)
    pair_chunks = [np.empty((2, 0), np.int64)]
    for pair_idx in chunks:
        pair_buckets = bucket_idx[pair_idx[0]]
        np.add.at(pair_counts, pair_buckets, int(crowds))
        is_paired[pair_idx] = True
        pair_chunks.append(
            pair_idx[
                :, pair_counts[pair_buckets] <= HOT_BUCKET_PAIRS * sizes[pair_buckets]
            ]
        )

    member_counts = np.bincount(bucket_idx[is_paired], minlength=len(sizes))
    pair_idx = np.hstack(pair_chunks)
    is_hot = is_paired & (pair_counts > HOT_BUCKET_PAIRS * member_counts)[bucket_idx]
    pairs = line_ids[order[pair_idx[:, ~is_hot[pair_idx[0]]]]]
    names = ["one", "other", "bucket", "members"]
    pair_nulls = pa.nulls(pairs.shape[1], pa.int64())
    member_nulls = pa.nulls(is_hot.sum(), pa.int64())
    yield pa.record_batch(
        [pairs.max(axis=0), pairs.min(axis=0), pair_nulls, pair_nulls], names
    )
    yield pa.record_batch(
        [
            line_ids[order[is_hot]],
            member_nulls,
            buckets[is_hot],
            member_counts[bucket_idx[is_hot]],
        ],
        names,
    )


def find_candidate_pairs(
    entries: Entries, min_similarity: float, next_only: bool = False
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Find the pairs in each bucket that pass the length filter and whose sketches match in enough bins.

    Return the entries' sort order and an iterator of (2, n) arrays of indices into that order.
    """
    order, starts, counts = _comparison_ranges(entries, min_similarity)
    ordered = {
        name: entries[name].take(order) for name in ("bucket", "length", "sketch")
    }
    return order, _compare_sketches(
        ordered, starts, np.minimum(counts, 1) if next_only else counts, min_similarity
    )


def _compare_sketches(
    entries: Entries, starts: np.ndarray, counts: np.ndarray, min_similarity: float
) -> Iterator[np.ndarray]:
    lengths = entries["length"]
    sketches = entries["sketch"]
    # Expected fraction of n-grams left intact by random edits; the margin allows for the sketch's sampling error.
    intact_fraction = min_similarity ** np.arange(max(NGRAM_LENGTH_RANGES) + 1)
    min_jaccard = np.maximum(
        0.7 * intact_fraction / (2 - intact_fraction), CHANCE_OVERLAP
    )
    max_distances = (BINS * (1 - min_jaccard) * 15 / 16).astype(np.uint8)[
        entries["bucket"] >> 32
    ]

    (active,) = np.nonzero(counts)
    for chunk in np.split(
        active,
        find_run_bounds(bounds_from_sizes(counts[active])[:-1] // PAIRS_PER_BATCH)[
            1:-1
        ],
    ):
        left = np.repeat(chunk, counts[chunk])
        right = starts[left] + offsets_within_segments(bounds_from_sizes(counts[chunk]))
        distances = _count_differing_bins(sketches.take(left), sketches.take(right))
        (matches,) = np.nonzero(distances <= max_distances[left])
        pairs = np.stack([left[matches], right[matches]])
        yield pairs[
            :,
            lengths[pairs].min(axis=0) + 1e-6
            >= min_similarity * lengths[pairs].max(axis=0),
        ]


def _count_differing_bins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bins per sketch pair. Adding 7 carries any of a nibble's low three bits into its high bit."""
    diff_bits = left.view(np.uint64) ^ right.view(np.uint64)
    flags = diff_bits & 0x7777777777777777
    flags += 0x7777777777777777
    flags |= diff_bits
    flags &= 0x8888888888888888
    # The multiplication sums a sketch's eight popcounts into the most significant byte.
    return np.bitwise_count(flags).view(np.uint64) * 0x0101010101010101 >> 56


def _comparison_ranges(
    entries: Entries, min_similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sort order and, for each sorted entry, the start and count of the later entries to compare it with.

    Within a bucket, lines of the same group are contiguous and are not compared. Groups are sorted by their shortest
    line. Singleton buckets are dropped.
    """
    buckets, order = _sort_with_indices(entries["bucket"])
    sizes = np.diff(find_run_bounds(buckets))
    order = order[np.repeat(sizes > 1, sizes)]
    buckets = segment_ids(bounds_from_sizes(sizes[sizes > 1]))
    # Sort on the low bits of the group id. Colliding groups stay distinct and are at worst split into several runs.
    groups = entries["group"][order]
    _, by_group = _sort_with_indices(buckets << 24 | groups & 0xFFFFFF)
    order, groups = order[by_group], groups[by_group]
    lengths = entries["length"][order]
    bounds = find_run_bounds(buckets + np.cumsum(np.diff(groups, prepend=0) != 0))
    run_ids = segment_ids(bounds)
    stride = int(lengths.max(initial=0)) + 1
    max_keys = buckets * stride + np.minimum(
        lengths / max(min_similarity, 1e-12) + 1e-6, stride - 1
    ).astype(np.int64)
    keys, by_length = _sort_with_indices(
        buckets * stride + np.minimum.reduceat(lengths, bounds[:-1])[run_ids]
    )
    bounds = find_run_bounds(run_ids[by_length])
    starts = np.repeat(bounds[1:], np.diff(bounds))
    return (
        order[by_length],
        starts,
        np.searchsorted(keys, max_keys[by_length], side="right") - starts,
    )
