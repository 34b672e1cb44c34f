"""Line normalisation using a character lookup table, which avoids tokenizing lines and looking up each word."""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import ArrayFunction, code_points, apply_in_slices

SPACE = ord(" ")
# Bytes of text per slice, sized to keep the working arrays in the CPU cache. Does not affect results.
CACHED_BYTES = 128 << 10
# Sentinel values in the lookup table. These are safe because control characters are never part of a word.
UNSEEN, DROPPED = 0, 1


class CachedCharacterNormaliser:
    """Cache the result of `normalise` for each character the first time it is seen.

    `normalise` must be context-independent: it drops a character, treats it as a word boundary, or maps it to a single
    character, which may be a standalone word. It must separate words with exactly one space.
    """

    def __init__(self, normalise: ArrayFunction):
        self._normalise = normalise
        # Normalised code point per character, negated for characters that are standalone words.
        self._forms = np.zeros(sys.maxunicode + 1, np.int32)

    def normalised(self, lines: pa.Array) -> pa.Array:
        """Return the same result as `normalise(lines)`, using the lookup table."""

        def normalise_chunk(chunk: pa.Array) -> pa.Array:
            codes, bounds = self._spelled(chunk)
            text = codes.astype("<i4", copy=False).tobytes().decode("utf-32-le")
            return pa.array(
                [text[start:end][:-1] for start, end in pairwise(bounds.tolist())],
                pa.string(),
            )

        return apply_in_slices(normalise_chunk, lines, CACHED_BYTES)

    def _spelled(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points, with a space after every word, and each line's bounds."""
        codes, bounds = code_points(
            pc.binary_join_element_wise(lines.cast(pa.string()).fill_null(""), " ", "")
        )
        mapped = self._forms.take(codes)
        if (is_unseen := mapped == UNSEEN).any():
            self._learn(np.unique(codes[is_unseen]))
            mapped = self._forms.take(codes)
        if len(standalone_idx := np.flatnonzero(mapped < 0)):
            letters = -mapped[standalone_idx]
            mapped = np.repeat(
                np.where(mapped < 0, SPACE, mapped), 1 + 2 * (mapped < 0)
            )
            mapped[standalone_idx + 2 * np.arange(len(standalone_idx)) + 1] = letters
            bounds = bounds + 2 * np.searchsorted(standalone_idx, bounds)
        mapped, bounds = _drop_code_points(mapped, bounds, mapped == DROPPED)
        is_space = mapped == SPACE
        return _drop_code_points(mapped, bounds, is_space & np.roll(is_space, 1))

    def _learn(self, codes: np.ndarray) -> None:
        mapped, bounds = code_points(
            self._normalise(pa.array([f"a{chr(code)}a" for code in codes]))
        )
        sizes = np.diff(bounds)
        middle = mapped[bounds[:-1] + sizes // 2]
        self._forms[codes] = np.select(
            [sizes == len("aa"), sizes == len("a x a")], [DROPPED, -middle], middle
        )


def _drop_code_points(
    codes: np.ndarray, bounds: np.ndarray, is_dropped: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return codes[~is_dropped], bounds - np.searchsorted(
        np.flatnonzero(is_dropped), bounds
    )
