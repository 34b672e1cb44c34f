"""Arrow and NumPy helpers for text processing tasks that run expensive operations once per distinct word."""

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 6 << 20
MEMO_BYTES = 64 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrayFunction = Callable[[pa.Array], pa.Array]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about `size` bytes to limit task memory. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // size
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
        )
    ]


def apply_in_slices(
    function: ArrayFunction, texts: pa.Array, size: int = SLICE_BYTES
) -> pa.Array:
    return pa.concat_arrays(
        [function(texts[row_slice]) for row_slice in text_slices(texts, size)]
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def map_texts(
    function: ArrayFunction, result_type: str, text: Column | str = "text"
) -> Column:
    """Apply `function` to the full texts of a column as an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return apply_in_slices(function, texts)

    # Mark the UDF nondeterministic so that the optimizer does not duplicate it in every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already sets a limit."""
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, str(SLICE_BYTES))
    )


def replace_matches(
    texts: pa.Array, pattern: str, replacement: str, cannot_match: pa.Array
) -> pa.Array:
    """Replace regex matches, skipping texts that a cheaper prefilter has flagged in `cannot_match`."""
    may_match = pc.invert(cannot_match)
    replaced = pc.replace_substring_regex(texts.filter(may_match), pattern, replacement)
    return pc.replace_with_mask(texts, may_match, replaced) if len(replaced) else texts


class WorkerCachedFunction:
    """Caches the function returned by `build(*arguments)` in each Python worker.

    The arguments are broadcast, so their size must be bounded. The cached function uses worker memory, so the Arrow
    batch size is reduced unless the session already sets it.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., ArrayFunction], *arguments
    ):
        configure_arrow_batch_size(spark)
        self._build = build
        # Compress the arguments: executors store broadcasts on disk uncompressed, and hash tables are mostly zeros.
        self._shared = spark.sparkContext.broadcast(
            {"arguments": zlib.compress(pickle.dumps(arguments), 1)}
        )

    def __call__(self, values: pa.Array) -> pa.Array:
        state = self._shared.value
        if "function" not in state:
            state["function"] = self._build(
                *pickle.loads(zlib.decompress(state["arguments"]))
            )
        return state["function"](values)


class WordCache:
    """Memoises a function of distinct words. The cache is cleared when it exceeds `MEMO_BYTES`."""

    def __init__(self, compute: ArrayFunction):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._results = self._compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget()
        return results


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def offsets_within_segments(bounds: np.ndarray) -> np.ndarray:
    """Return each element's offset within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_consecutive_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of values equal to their predecessor, and the offset of each within its run."""
    indices = np.flatnonzero(values[1:] == values[:-1]) + 1
    return (
        indices,
        offsets_within_segments(find_run_bounds(indices - np.arange(len(indices)))) + 1,
    )


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the bounds of each list."""
    return lists.flatten().to_numpy(), bounds_from_sizes(
        lists.value_lengths().fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text `t` is `distinct[index[bounds[t]:bounds[t + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def where(self, mask: np.ndarray) -> "Words":
        """Keep only the word occurrences where `mask` is true."""
        return Words(
            self.distinct,
            self.index[mask],
            self.bounds - np.searchsorted(np.flatnonzero(~mask), self.bounds),
        )

    def filled(self) -> "Words":
        return self.where((pc.binary_length(self.distinct).to_numpy() > 0)[self.index])

    def rewritten(self, replacements: pa.Array) -> "Words":
        """Map each distinct word to its replacement, dropping words whose replacement is empty."""
        encoded = pc.dictionary_encode(replacements)
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.index], self.bounds
        ).filled()

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            to_list_array(self.distinct.take(self.index), self.bounds), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded = pc.dictionary_encode(lists.flatten())
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds_from_sizes(lists.value_lengths().to_numpy()),
    ).filled()


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all words as a flat array, and the bounds of each word."""
    concatenated = pc.binary_join(to_list_array(words, np.array([0, len(words)])), "")[
        0
    ].as_py()
    codepoints = np.frombuffer(concatenated.encode("utf-32-le"), "<i4").astype(np.int64)
    return codepoints, bounds_from_sizes(pc.utf8_length(words).to_numpy())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_words(words: pa.Array, stem_lengths: Iterable[int] = ()) -> np.ndarray:
    """Return a row of 64-bit hashes per word: the full word's hash, then a prefix hash for each stem length."""
    codepoints, bounds = code_points(words)
    prefix_sums = np.cumulative_sum(
        splitmix64(offsets_within_segments(bounds) << 21 | codepoints),
        include_initial=True,
    )
    starts, ends = bounds[:-1], bounds[1:]
    stem_hashes = [
        prefix_sums[np.minimum(starts + length, ends)] - prefix_sums[starts]
        for length in stem_lengths
    ]
    return np.column_stack(
        [splitmix64(prefix_sums[ends] - prefix_sums[starts]), *stem_hashes]
    )
