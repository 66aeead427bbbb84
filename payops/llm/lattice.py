"""Text segmentation into vocabulary pieces using a suffix array.

The texts in a batch are concatenated and indexed once. A binary search per piece finds the range
of its occurrences, each of which becomes an edge in the lattice. Edges are sorted by position and
relaxed in that order, vectorised across all texts.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from payops.llm.arrays import (
    get_parent_indices,
    concat_ranges,
    iter_run_slices,
    is_run_start,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, using prefix doubling."""
    keys = np.ndarray(len(data), ">u8", data.tobytes() + bytes(7), strides=(1,)).astype(
        np.uint64
    )
    sort_order, prefix_length = np.argsort(keys), 8
    while prefix_length < depth:
        ranks = np.zeros(len(data) + prefix_length, np.int64)
        ranks[sort_order] = np.cumsum(is_run_start(keys[sort_order]))
        keys = ranks[:-prefix_length] * (len(data) + 1) + ranks[prefix_length:]
        sort_order = np.argsort(keys)
        prefix_length = 2 * prefix_length
    return sort_order


class Patterns(NamedTuple):
    """Pieces in byte order, with lower and upper bounds on the suffixes that start with each."""

    ids: np.ndarray
    lengths: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, piece_to_id: dict[bytes, int]) -> "Patterns":
        """Build search patterns from a mapping of pieces to ids."""
        sorted_pieces = sorted(piece_to_id)
        width = max(map(len, piece_to_id))
        return cls(
            np.array([piece_to_id[piece] for piece in sorted_pieces]),
            np.array([len(piece) for piece in sorted_pieces]),
            np.array(sorted_pieces, f"S{width}"),
            np.array([piece.ljust(width, b"\xff") for piece in sorted_pieces]),
        )


class Lattice(NamedTuple):
    """Segmentation lattice with edges from byte ``starts`` to ``ends``, sorted by ``depths``.

    The bytes are divided into *spans* that no edge crosses, with boundaries marked by ``is_bound``.
    An edge's depth is its end offset relative to the start of its span.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    depths: np.ndarray
    is_bound: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, patterns: Patterns) -> "Lattice":
        """Build a lattice from every piece occurrence that lies within a single text."""
        width = patterns.least.itemsize
        suffix_array = build_suffix_array(data, width)
        suffixes = np.ndarray(
            len(data), f"S{width}", data.tobytes() + bytes(width), strides=(1,)
        )
        suffixes = suffixes[suffix_array]
        first_match = np.searchsorted(suffixes, patterns.least)
        counts = np.searchsorted(suffixes, patterns.greatest, "right") - first_match
        starts = suffix_array[concat_ranges(first_match, counts)]
        ids = patterns.ids.repeat(counts)
        ends = starts + patterns.lengths.repeat(counts)
        in_bounds = ends <= offsets[1:].repeat(np.diff(offsets))[starts]
        ids = ids[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]

        max_ends = np.zeros(len(data) + 1, np.int64)
        positions = np.arange(len(data) + 1)
        np.maximum.at(max_ends[1:], starts, ends)
        is_bound = np.maximum.accumulate(max_ends) <= positions
        span_offsets = np.flatnonzero(is_bound)
        depths = ends - span_offsets[get_parent_indices(span_offsets)][starts]
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        by_depth = np.argsort(depths, kind="stable")
        return cls(
            ids[by_depth], starts[by_depth], ends[by_depth], depths[by_depth], is_bound
        )

    def _waves(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return (
            (self.ids[level], self.starts[level], self.ends[level])
            for level in iter_run_slices(self.depths)
        )

    def relax_scores(self, last_piece: np.ndarray, scores: np.ndarray) -> None:
        """Set ``last_piece[end]`` to the final piece of the highest-scoring (Viterbi) path."""
        best_scores = np.full(len(last_piece), -np.inf)
        best_starts = np.full(len(last_piece), len(last_piece))
        for ids, starts, ends in self._waves():
            path_scores = (
                np.where(self.is_bound[starts], 0, best_scores[starts]) + scores[ids]
            )
            np.maximum.at(best_scores, ends, path_scores)
            np.minimum.at(
                best_starts,
                ends,
                np.where(path_scores == best_scores[ends], starts, len(last_piece)),
            )
            is_selected = starts == best_starts[ends]
            last_piece[ends[is_selected]] = ids[is_selected]

    def relax_merges(
        self,
        last_piece: np.ndarray,
        is_compatible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> None:
        """Set ``last_piece[end]`` to the final piece in the BPE encoding of the text up to ``end``.

        A sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
        unchanged when encoded on its own. So only one edge into a position fits its preceding piece.
        """
        for ids, starts, ends in self._waves():
            is_selected = self.is_bound[starts]
            inner_edges = np.flatnonzero(~is_selected)
            is_selected[inner_edges] = is_compatible(
                last_piece[starts[inner_edges]], ids[inner_edges]
            )
            last_piece[ends[is_selected]] = ids[is_selected]

    def path_ends(self, last_piece: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each span and return the end offsets of the selected pieces."""
        is_end = self.is_bound.copy()
        is_end[0] = False
        ends = np.flatnonzero(is_end)
        while len(ends):
            ends = ends - lengths[last_piece[ends]]
            ends = ends[~self.is_bound[ends]]
            is_end[ends] = True
        return np.flatnonzero(is_end)
