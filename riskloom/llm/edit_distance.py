"""Levenshtein similarity for single string pairs (near-linear time for similar strings) and for batches of pairs."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from riskloom.llm.words import bounds_from_sizes, code_points, find_run_bounds

MAX_CACHED_CHARACTERS = 1_024
ANCHOR_CHARACTERS = 12
# Batching parameters for pair verification. These affect performance only, not results.
BATCH_CHARACTERS = 1 << 19
MIN_BATCH_PAIRS = 24
BATCH_LETTERS = 256
LONG_CHARACTERS = 1_024


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether 1 - (Levenshtein distance / length of the longer string) is at least `min_similarity`."""
    max_edits = _max_edits(max(len(left), len(right)), min_similarity)
    if abs(len(left) - len(right)) > max_edits:
        return False
    return (
        _distance_upper_bound(left, right) <= max_edits
        or edit_distance(left, right) <= max_edits
    )


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    match_masks = defaultdict(int)
    for position, character in enumerate(left):
        match_masks[character] |= 1 << position
    vp, vn = _myers_last_column(right, match_masks.__getitem__, (1 << len(left)) - 1, 1)
    return len(right) + vp.bit_count() - vn.bit_count()


class PackedStrings:
    """Multiple strings packed into one bit vector, with a padding bit after each to absorb carries."""

    def __init__(self, strings: Sequence[str]):
        self._lengths = np.array([len(string) for string in strings])
        self._bounds = bounds_from_sizes(self._lengths + 1)
        points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), "<i4"
        ).copy()
        points[self._bounds[1:] - 1] = -1
        self._rows = _pack_bits(points >= 0)
        self._first_rows = _pack_bits(np.roll(points < 0, 1))
        self._places = lru_cache(MAX_CACHED_CHARACTERS)(
            lambda character: _pack_bits(points == ord(character))
        )

    def distances(self, text: str) -> np.ndarray:
        """Return the Levenshtein distance from each packed string to `text`."""
        column = _myers_last_column(text, self._places, self._rows, self._first_rows)
        vp, vn = (_unpack_bits(vector, int(self._bounds[-1])) for vector in column)
        return len(text) + np.add.reduceat(vp - vn, self._bounds[:-1], dtype=np.int32)

    def similar_to(self, text: str, min_similarity: float) -> np.ndarray:
        """Return a boolean mask of the strings similar to `text`, as defined by `are_similar`."""
        return self.distances(text) <= _max_edits(
            np.maximum(self._lengths, len(text)), min_similarity
        )


def find_spanning_pairs(
    left_texts: Sequence[str],
    right_texts: Sequence[str],
    groups: np.ndarray,
    min_similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of similar (left, right) index pairs that connects the same groups as all similar pairs.

    `groups` holds the group ID of each string in `left_texts`, followed by those for `right_texts`.
    """
    groups, packed_right = groups.copy(), None
    right_groups = groups[len(left_texts) :]
    for left_idx, text in enumerate(left_texts):
        # Similar pairs are cheap to verify individually, so only fall back to the packed comparison after a mismatch.
        while len(unconnected := np.flatnonzero(right_groups != groups[left_idx])):
            if not are_similar(text, right_texts[unconnected[0]], min_similarity):
                break
            groups[groups == right_groups[unconnected[0]]] = groups[left_idx]
            yield left_idx, unconnected[0]
        if len(unconnected) > 1:
            packed_right = packed_right or PackedStrings(right_texts)
            for right_idx in unconnected[
                packed_right.similar_to(text, min_similarity)[unconnected]
            ]:
                if right_groups[right_idx] != groups[left_idx]:
                    groups[groups == right_groups[right_idx]] = groups[left_idx]
                    yield left_idx, right_idx


def similar_pair_mask(
    texts: pa.Array, pairs: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return a boolean mask of the pairs that satisfy `are_similar`. `pairs` holds two rows of indices into `texts`.

    Trimming the same number of characters from the ends of two strings never increases their distance. Prefixes are
    therefore compared first, which filters out unrelated strings at a fraction of the cost.
    """
    points, bounds = code_points(texts)
    starts = bounds[pairs]
    lengths = np.diff(bounds)[pairs]
    min_lengths = lengths.min(axis=0)
    max_lengths = lengths.max(axis=0)
    max_edits = _max_edits(max_lengths, min_similarity)
    is_similar = np.zeros(len(max_lengths), bool)
    prefix_lengths = lengths - np.clip(
        max_lengths - 2 * max_edits.astype(np.int64), 0, min_lengths
    )
    for batch in _batch_by_length(
        np.flatnonzero(max_lengths - min_lengths <= max_edits), max_lengths
    ):
        is_exact = False
        if len(batch) >= MIN_BATCH_PAIRS:
            batch = batch[
                _distance_lower_bound(
                    points, starts[:, batch], prefix_lengths[:, batch]
                )[0]
                <= max_edits[batch]
            ]
        if (
            len(batch) >= MIN_BATCH_PAIRS
            and max_lengths[batch].max() <= LONG_CHARACTERS
        ):
            lower_bounds, is_exact = _distance_lower_bound(
                points, starts[:, batch], lengths[:, batch]
            )
            batch = batch[lower_bounds <= max_edits[batch]]
        pair_texts = (texts.take(indices).to_pylist() for indices in pairs[:, batch])
        is_similar[batch] = is_exact or [
            are_similar(left, right, min_similarity) for left, right in zip(*pair_texts)
        ]
    return is_similar


def _batch_by_length(indices: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Split `indices` into size-bounded batches whose lengths, counted as at least 64, differ by less than 50%."""
    indices = indices[np.argsort(lengths[indices])]
    for bucket in np.split(
        indices,
        find_run_bounds(np.ceil(2 * np.log2(np.maximum(lengths[indices], 64))))[1:-1],
    ):
        yield from np.array_split(
            bucket, np.maximum(lengths[bucket], 64).sum() // BATCH_CHARACTERS + 1
        )


def _distance_lower_bound(
    points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return a lower bound on the edit distance of each pair of `points` slices, and whether the bounds are exact.

    Vectorises `_myers_last_column` over all pairs using 64-bit words. Each word lags one column behind the previous
    word, whose carries it depends on (Hyyrö, 2003). With more than `BATCH_LETTERS` distinct characters, some
    collide and compare as equal.
    """
    (rows, columns), num_pairs = lengths.max(axis=1), lengths.shape[1]
    if not rows:
        return lengths[1], True
    num_words = -(-rows // 64)
    word_idx = np.arange(num_words)[:, None]
    num_steps = columns + num_words - 1
    left = points.take(starts[0] + np.arange(64 * num_words)[:, None], mode="clip")
    right = points.take(
        starts[1] + np.arange(num_steps - 1, -num_words - 1, -1)[:, None], mode="clip"
    )
    is_present = np.zeros(max(left.max(), right.max()) + 1, bool)
    is_present[left] = is_present[right] = True
    char_ids = np.cumsum(is_present) - 1
    cells = np.arange(num_words * num_pairs).reshape(num_words, num_pairs)
    mask_offsets = char_ids % BATCH_LETTERS * cells.size
    left = mask_offsets[left]
    right = mask_offsets[right]
    match_masks = np.zeros(min(char_ids[-1] + 1, BATCH_LETTERS) * cells.size, np.uint64)
    for bit in range(64):
        match_masks[left[bit::64] + cells] |= np.uint64(1 << bit)

    vn, hp_carry, hn_carry = np.zeros((3, num_words, num_pairs), np.uint64)
    vp, hp_carry[0] = ~vn, 1
    last_vp, last_vn = vp.flatten(), vn.flatten()
    end_steps = (lengths[1] + word_idx).ravel()
    end_order = np.argsort(end_steps)
    step_bounds = np.searchsorted(end_steps[end_order], np.arange(1, num_steps + 2))
    for step in range(num_steps):
        eq = match_masks.take(right[num_steps - 1 - step :][:num_words] + cells)
        eq[step + 1 :] = 0
        eq |= hn_carry
        d0 = ((eq & vp) + vp) ^ vp | eq | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        carries = hp[:-1] >> 63, hn[:-1] >> 63
        hp, hn = hp << 1 | hp_carry, hn << 1 | hn_carry
        hp_carry[1:], hn_carry[1:] = carries
        vp, vn = hn | ~(d0 | hp), d0 & hp
        finished = end_order[step_bounds[step] : step_bounds[step + 1]]
        last_vp[finished], last_vn[finished] = vp.take(finished), vn.take(finished)

    row_masks = np.array([(1 << bits) - 1 for bits in range(65)], np.uint64)[
        np.clip(lengths[0] - 64 * word_idx, 0, 64)
    ]
    vp_count, vn_count = (
        np.bitwise_count(vector[cells] & row_masks).sum(axis=0, dtype=int)
        for vector in (last_vp, last_vn)
    )
    return lengths[1] + vp_count - vn_count, bool(char_ids[-1] < BATCH_LETTERS)


def _max_edits(
    longer_length: int | np.ndarray, min_similarity: float
) -> float | np.ndarray:
    return (1 - min_similarity) * longer_length + 1e-9


def _myers_last_column(
    text: str, get_match_mask: Callable[[str], int], rows: int, first_rows: int
) -> tuple[int, int]:
    """Return the +1 and -1 vertical deltas of the distance matrix's last column as bit vectors (Myers, 1999).

    `vp`/`vn` and `hp`/`hn` mark positive/negative vertical and horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    vp, vn = rows, 0
    for character in text:
        eq = get_match_mask(character) | vn
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp = (vn | rows ^ (d0 | vp)) << 1 | first_rows
        hn = (d0 & vp) << 1
        vp = (hn | rows ^ (d0 | hp)) & rows
        vn = d0 & hp & rows
    return vp, vn


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _unpack_bits(vector: int, size: int) -> np.ndarray:
    packed = np.frombuffer(vector.to_bytes(size // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=size, bitorder="little").view(np.int8)


def _distance_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the distance by aligning on a common substring and summing the edits on either side."""
    if left == right:
        return 0
    if len(left) > 3 * ANCHOR_CHARACTERS:
        for left_pos in (len(left) // 2, len(left) // 3, 2 * len(left) // 3):
            right_pos = right.find(
                left[left_pos : left_pos + ANCHOR_CHARACTERS],
                max(0, left_pos - len(left) // 8),
            )
            if right_pos >= 0:
                suffix_edits = _distance_upper_bound(
                    left[left_pos + ANCHOR_CHARACTERS :],
                    right[right_pos + ANCHOR_CHARACTERS :],
                )
                return (
                    _distance_upper_bound(left[:left_pos], right[:right_pos])
                    + suffix_edits
                )
    return edit_distance(left, right)
