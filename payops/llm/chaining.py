"""Chain and extend seed matches between two word sequences into local alignments.

Throughout, x is a position in the document and y is a position in its source.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, product
from typing import NamedTuple

# Chain score penalty per word skipped in either sequence; a matched word scores 1.
GAP_COST = 0.05

# X-drop threshold: prune an alignment once it falls this many edits below the best score.
_DROP = 7

# Sentinel x for a pruned diagonal, chosen so that it stays negative after one more edit.
_UNREACHABLE = -2

# At this rate an extension continues as long as at least every second word matches.
_LOOSE_EDIT_RATE = 0.51


class Match(NamedTuple):
    """An exact match of ``length`` words starting at positions ``x`` and ``y``."""

    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    """Two spans aligned with ``edits`` word insertions, deletions and substitutions."""

    x: int
    x_end: int
    y: int
    y_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self.nodes = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the entry at the zero-based ``index`` if ``value`` is greater."""
        node = index + 1
        while node < len(self.nodes) and self.nodes[node] < value:
            self.nodes[node] = value
            node += node & -node

    def greatest(self, prefix_length: int) -> tuple:
        """Return the maximum of the first ``prefix_length`` entries."""
        best = self.nodes[0]
        while prefix_length:
            if self.nodes[prefix_length] > best:
                best = self.nodes[prefix_length]
            prefix_length &= prefix_length - 1
        return best


def chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Group matches, sorted by x, into collinear chains and yield the highest-scoring first.

    The gap cost is linear, so the best predecessor of a match maximises its score plus the gap cost
    of its end position. A sweep along x stores those values in a Fenwick tree indexed by end y.
    """
    if len(matches) == 1:
        yield list(matches)
        return
    pending = sorted(
        range(len(matches)), key=lambda i: -matches[i].x - matches[i].length
    )
    y_ends = sorted({y + length for _, y, length in matches})
    tree = MaxFenwickTree(len(y_ends), (0.0, -1))
    scores = []
    predecessors = []
    for x, y, length in matches:
        while pending and (candidate := matches[pending[-1]]).x + candidate.length <= x:
            end_cost = GAP_COST * (candidate.x + candidate.y + 2 * candidate.length)
            tree_index = bisect_left(y_ends, candidate.y + candidate.length)
            match_index = pending.pop()
            tree.offer(tree_index, (scores[match_index] + end_cost, match_index))
        value, predecessor = tree.greatest(bisect_right(y_ends, y))
        gain = value - GAP_COST * (x + y)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    visited = {-1}
    for match_index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while match_index not in visited:
            visited.add(match_index)
            chain.append(matches[match_index])
            match_index = predecessors[match_index]
        if chain:
            yield chain[::-1]


def _is_dead_end(
    words: Sequence[int], source: Sequence[int], start: int, edit_rate: float
) -> bool:
    """Check whether too few words match after ``start``, in any order, to offset a single edit.

    A short lookahead is enough: without that many matches, every path is pruned within the window.
    """
    min_matches = math.floor(1 / edit_rate)
    stop = start + min_matches + math.ceil(_DROP / (1 - edit_rate)) + 2
    source_words = set(source[start:stop])
    return sum(word in source_words for word in words[start:stop]) < min_matches


def _find_extensions(
    words: Sequence[int], source: Sequence[int], edit_rate: float
) -> list[tuple[int, int, int]]:
    """Return the lengths and edit count of each prefix alignment that improves the best score.

    The score is the unused edit budget at ``edit_rate``. The search tracks the furthest point on
    each diagonal, one edit at a time (Zhang et al., "A greedy algorithm for aligning DNA
    sequences", 2000), so it is cheap where the sequences match.
    """
    extensions = []
    best_score = -1.0
    x_limit = len(words)
    y_limit = len(source)
    # Furthest x on each diagonal, starting at ``min_diagonal - 1``. The first step hits the origin.
    frontier = [_UNREACHABLE, -1, _UNREACHABLE]
    min_diagonal = 0
    edits = 0
    min_length = min(x_limit, y_limit)
    # Upper bound on the score, even for a path that reaches the end of the shorter sequence.
    while edit_rate * (min_length + edits / 2) - edits > best_score:
        if edits == 1 and _is_dead_end(words, source, extensions[0][0], edit_rate):
            break
        next_frontier = []
        for diagonal, below, same, above in zip(
            count(min_diagonal), frontier, frontier[1:], frontier[2:]
        ):
            x = (below if below > same else same) + 1
            if above > x:
                x = above
            y = x - diagonal
            if x < 0 or x > x_limit or y > y_limit:
                next_frontier.append(_UNREACHABLE)
                continue
            while x < x_limit and y < y_limit and words[x] == source[y]:
                x, y = x + 1, y + 1
            score = edit_rate * (x - diagonal / 2) - edits
            if score > best_score + 1e-9:
                extensions.append((x, y, edits))
                best_score = score
            next_frontier.append(x if score > best_score - _DROP else _UNREACHABLE)
        while next_frontier and next_frontier[-1] == _UNREACHABLE:
            next_frontier.pop()
        if not next_frontier:
            break
        while next_frontier[0] == _UNREACHABLE:
            next_frontier = next_frontier[1:]
            min_diagonal = min_diagonal + 1
        frontier = [
            _UNREACHABLE,
            _UNREACHABLE,
            *next_frontier,
            _UNREACHABLE,
            _UNREACHABLE,
        ]
        min_diagonal = min_diagonal - 1
        edits = edits + 1
    return extensions


def extend(
    words: Sequence[int], source: Sequence[int], edit_rate: float
) -> tuple[int, int, int]:
    """Return the prefix lengths and edit count with the most unused edit budget at ``edit_rate``."""
    return _find_extensions(words, source, edit_rate)[-1]


def align(
    chain: Sequence[Match],
    words: Sequence[int],
    source: Sequence[int],
    edit_rate: float,
    max_gap: int,
) -> list[Alignment]:
    """Extend a chain of matches into alignments with at most ``edit_rate`` edits per word.

    Each match not yet covered is extended in both directions. Consecutive alignments are merged
    across up to ``max_gap`` unmatched words if the result stays within the edit rate.
    """
    alignments = []
    for x, y, length in chain:
        if alignments and x + length <= alignments[-1].x_end:
            continue
        follows_previous = (
            alignments and x >= alignments[-1].x_end and y >= alignments[-1].y_end
        )
        x_min, y_min = (
            (alignments[-1].x_end, alignments[-1].y_end) if follows_previous else (0, 0)
        )
        backward = extend(words[x_min:x][::-1], source[y_min:y][::-1], edit_rate)
        forward = extend(words[x:], source[y:], edit_rate)
        current = Alignment(
            x - backward[0],
            x + forward[0],
            y - backward[1],
            y + forward[1],
            backward[2] + forward[2],
        )
        if (
            follows_previous
            and (gap := max(current.x - x_min, current.y - y_min)) <= max_gap
        ):
            previous = alignments[-1]
            merged = current._replace(
                x=previous.x, y=previous.y, edits=previous.edits + gap + current.edits
            )
            if 2 * merged.edits <= edit_rate * (
                current.x_end - previous.x + current.y_end - previous.y
            ):
                alignments.pop()
                current = merged
        alignments.append(current)
    return alignments


def extend_alignments(
    alignments: Sequence[Alignment],
    words: Sequence[int],
    source: Sequence[int],
    edit_rate: float,
    min_words: int,
) -> list[Alignment]:
    """Return alignments of at least ``min_words``, extending shorter ones within their edit budget.

    ``align`` stops at dense runs of edits, even if the whole passage would satisfy ``edit_rate``.
    """
    results = [span for span in alignments if span.x_end - span.x >= min_words]
    for x, x_end, y, y_end, edits in alignments:
        is_short = 0 < x_end - x < min_words
        if not is_short or any(span.x <= x and x_end <= span.x_end for span in results):
            continue
        # Any longer passage contains a span under twice the minimum length that also meets the rate.
        max_extension = 2 * min_words
        left_extensions = _find_extensions(
            words[:x][::-1][:max_extension], source[:y][::-1], _LOOSE_EDIT_RATE
        )
        right_extensions = _find_extensions(
            words[x_end:][:max_extension], source[y_end:], _LOOSE_EDIT_RATE
        )
        candidates = [
            Alignment(
                x - x_left,
                x_end + x_right,
                y - y_left,
                y_end + y_right,
                edits + left_edits + right_edits,
            )
            for (x_left, y_left, left_edits), (
                x_right,
                y_right,
                right_edits,
            ) in product(left_extensions, right_extensions)
            if x_left + x_end - x + x_right >= min_words
            and 2 * (edits + left_edits + right_edits)
            <= edit_rate * (x_left + x_end - x + x_right + y_left + y_end - y + y_right)
        ]
        if candidates:
            best = max(candidates, key=lambda span: (span.x_end - span.x, -span.edits))
            results = [
                span for span in results if span.x < best.x or best.x_end < span.x_end
            ] + [best]
    return results
