"""Checks for whether byte-pair encoding (BPE) leaves two adjacent pieces unchanged."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from payops.llm.arrays import GOLDEN_GAMMA

_trace_merges = 21  # Number of hash bits used to index the pair cache.


def _history(piece: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """Return (next merge score, first symbol, last symbol) for each BPE merge state of a piece."""
    symbols, states = list(piece), []
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-np.inf)
        states.append((best_score, symbols[0], symbols[-1]))
        if best_score == -np.inf:
            return states
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


@dataclass(frozen=True)
class Merges:
    """Each piece's sequence of BPE merge states, and the scores of all possible merges.

    SentencePiece always merges the highest-scoring adjacent pair, taking the leftmost on ties.
    """

    is_reachable: np.ndarray
    first_state: np.ndarray
    next_scores: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    @classmethod
    def of(cls, piece_to_id: dict[str, int], scores: np.ndarray) -> "Merges":
        """Build the merge states from a piece-to-id mapping and ``scores`` indexed by id."""
        piece_to_score = {
            piece: float(scores[piece_id]) for piece, piece_id in piece_to_id.items()
        }
        is_reachable = np.zeros(len(scores), bool)
        first_state = np.zeros(len(scores), np.int64)
        states, merges = [], {len(scores) ** 2: -np.inf}
        for piece, piece_id in piece_to_id.items():
            history = _history(piece, piece_to_score)
            is_reachable[piece_id], first_state[piece_id] = history[-1][
                1
            ] == piece, len(states)
            states += [
                (score, piece_to_id[left], piece_to_id[right])
                for score, left, right in history
            ]
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merges[
                        piece_to_id[piece[:split]] * len(scores)
                        + piece_to_id[piece[split:]]
                    ] = piece_to_score[piece]
        columns = [
            *zip(*states, strict=True),
            *zip(*sorted(merges.items()), strict=True),
        ]
        return cls(is_reachable, first_state, *map(np.array, columns))

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no cross-boundary merge takes priority."""
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left = self.first_state[left]
        right = self.first_state[right]
        while len(active_pairs):
            boundary_keys = (
                self.rightmost[left] * len(self.first_state) + self.leftmost[right]
            )
            indices = np.searchsorted(self.pairs, boundary_keys)
            boundary_scores = np.where(
                self.pairs[indices] == boundary_keys, self.pair_scores[indices], -np.inf
            )
            left_scores = self.next_scores[left]
            right_scores = self.next_scores[right]
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_compatible[active_pairs[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible

    def remembering(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Memoise ``stay_apart`` in a fixed-size cache whose entries pack a pair key and result."""
        cache = np.full(1 << _trace_merges, -1, np.int64)

        def is_compatible_cached(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_keys = left * len(self.first_state) + right
            slots = (
                pair_keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _trace_merges
            ).view(np.int64)
            entries = cache[slots]
            if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
                unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
                results = self.stay_apart(
                    *np.divmod(unique_keys, len(self.first_state))
                )
                cache[slots[misses]] = entries[misses] = (2 * unique_keys + results)[
                    inverse
                ]
            return (entries & 1).astype(bool)

        return is_compatible_cached
