"""Word segmentation lattices over a subword vocabulary, marginalised with the forward algorithm."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import (
    code_points,
    offsets_within_segments,
    segment_ids,
    find_run_bounds,
)

CODE_POINT_BITS = 21
FALLBACK_PIECES = 512


class Vocabulary:
    """A trie of subword pieces. Unknown characters map to one of `FALLBACK_PIECES` buckets by Unicode range."""

    def __init__(self, pieces: Sequence[str]):
        children, piece_id_by_node = {}, {}
        for index, piece in enumerate(pieces):
            node = 0
            for character in piece:
                node = children.setdefault(
                    node << CODE_POINT_BITS | ord(character), len(children) + 1
                )
            piece_id_by_node[node] = FALLBACK_PIECES + index
        transitions = sorted(children)
        self.size = FALLBACK_PIECES + len(pieces)
        self._steps = np.array([*transitions, np.iinfo(np.int64).max])
        self._children = np.array([*map(children.get, transitions), 0])
        self._piece_at = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(children) + 1)]
        )

    def matches(
        self, codepoints: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and id of every piece that begins at one of `starts`."""
        char_piece_ids = (codepoints >> 7) % FALLBACK_PIECES
        multi_char_matches = []
        active_starts = starts
        nodes = np.zeros_like(starts)
        length = 0
        while len(active_starts):
            transitions = nodes << CODE_POINT_BITS | codepoints[active_starts + length]
            indices = np.searchsorted(self._steps, transitions)
            is_match = self._steps[indices] == transitions
            active_starts = active_starts[is_match]
            nodes = self._children[indices[is_match]]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            match_starts = active_starts[piece_ids >= 0]
            piece_ids = piece_ids[piece_ids >= 0]
            if length == 1:
                char_piece_ids[match_starts] = piece_ids
            else:
                multi_char_matches.append(
                    (match_starts, match_starts + length, piece_ids)
                )
        return tuple(
            map(
                np.concatenate,
                zip((starts, starts + 1, char_piece_ids[starts]), *multi_char_matches),
            )
        )


class Lattice:
    """Segmentation lattice for a batch of words, with a node per character boundary and an edge per matching piece.

    `pieces` and `words` hold each edge's piece id and word index. Weights are log probabilities, one row per edge.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        # Pieces never contain a space, so the space appended to each word ends matching and acts as its final node.
        codepoints, bounds = code_points(pc.binary_join_element_wise(words, " ", ""))
        self._starts, self._ends, self.pieces = vocabulary.matches(
            codepoints, np.flatnonzero(codepoints != ord(" "))
        )
        self._first = bounds[:-1]
        self._last = bounds[1:] - 1
        self._depths = offsets_within_segments(bounds)
        self.words = segment_ids(bounds)[self._starts]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log marginal likelihood over all segmentations, for each word and each column of `weights`."""
        return self._sweep(
            self._first, self._starts, self._ends, self._depths, weights
        )[self._last]

    def edge_shares(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge, using the forward-backward algorithm."""
        forward = self._sweep(
            self._first, self._starts, self._ends, self._depths, weights
        )
        backward = self._sweep(
            self._last, self._ends, self._starts, -self._depths, weights
        )
        return np.exp(
            forward[self._starts]
            + weights
            + backward[self._ends]
            - forward[self._last][self.words]
        )

    @staticmethod
    def _sweep(origins, sources, targets, levels, weights) -> np.ndarray:
        """Compute the log-sum-exp over all paths from `origins`. Edges leaving the same level never share a target."""
        log_sums = np.full((len(levels), *weights.shape[1:]), -np.inf, weights.dtype)
        log_sums[origins] = 0
        order = np.argsort(levels[sources], kind="stable")
        for start, end in pairwise(find_run_bounds(levels[sources[order]]).tolist()):
            edges = order[start:end]
            target_nodes = targets[edges]
            incoming = log_sums.take(sources[edges], axis=0) + weights.take(
                edges, axis=0
            )
            log_sums[target_nodes] = np.logaddexp(
                log_sums.take(target_nodes, axis=0), incoming
            )
        return log_sums
