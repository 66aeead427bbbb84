"""Per-document stages of the passage search: seeding, chaining and alignment.

NumPy call overhead dominates on a single text, so texts are seeded and chained in batches.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from payops.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    iter_bounded_slices,
    byte_parts,
    split_lists,
    build_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    iter_run_slices,
    mix64,
    is_run_start,
    struct_lists_to_matrices,
)
from payops.llm.chaining import Match, align, chains, extend_alignments
from payops.llm.words import split_words, iter_text_batches, hash_windows

# Word hashes are stored in pages so that extracting an excerpt does not copy the whole text.
PAGE_WORDS = 32

# Batch limits for words or matches, and for excerpts. An oversized text gets its own batch.
_GROUP_SIZE, _GROUP_EXCERPTS = 1 << 16, 64

# Document frequency thresholds. Seeds can miss part of a passage with edits near its ends, so
# documents sharing a rare link are always compared. Up to FEW_HOLDERS documents, their links only
# need to span most of a passage.
_RARE_HOLDERS, FEW_HOLDERS = 8, 64

_SEED_TYPE = pa.struct(
    {"seed": pa.int64(), "position": pa.int32(), "is_first": pa.bool_()}
)
_PROBE_TYPE = pa.struct({"link": pa.int64(), "first": pa.int32(), "last": pa.int32()})
CHAIN_TYPE = pa.struct(
    {
        "source_id": pa.int64(),
        "first_page": pa.int32(),
        "pages": pa.int32(),
        "chains": pa.list_(pa.binary()),
    }
)
PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
        "source_stop": pa.int32(),
        "edits": pa.int32(),
    }
)


def _reduce_sliding_window(
    operation: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum or maximum over each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = operation(values[:-step], values[step:])
        covered = covered + step
    return values


def _paginate_words(words: np.ndarray, offsets: np.ndarray) -> pa.Array:
    counts = -(-np.diff(offsets) // PAGE_WORDS)
    starts = offsets[:-1].repeat(counts) + PAGE_WORDS * concat_ranges(0, counts)
    return build_list_array(
        build_binary_array(words, np.append(starts, len(words))),
        lengths_to_offsets(counts),
    )


def flatten_pages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of paged texts and the offset of each text."""
    data, starts = byte_parts(texts.flatten())
    return (
        data.view(np.uint32),
        starts[lengths_to_offsets(texts.value_lengths().to_numpy())] // 4,
    )


def _get_word_arrays(texts: pa.Array) -> list[np.ndarray]:
    return split_lists(*flatten_pages(texts))


def _build_span_mask(size: int, spans: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any ``(start, stop)`` span."""
    starts, stops = (np.bincount(spans[:, side], minlength=size + 1) for side in (0, 1))
    return np.cumsum(starts - stops)[:size] > 0


def _unpack_spans(packed: pa.Array, starts: np.ndarray) -> np.ndarray:
    """Decode each text's spans and shift them by that text's word offset in ``starts``."""
    data, offsets = byte_parts(packed)
    return (data.view(np.int32) + starts.repeat(np.diff(offsets) // 4)).reshape(-1, 2)


def _flatten_struct_fields(lists: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Flatten struct lists into one array per field, plus offsets. Null lists count as empty."""
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    return fields, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _iter_excerpt_lists(excerpts: pa.Array) -> Iterator[list[dict]]:
    """Yield each text's excerpts, reading by column because Arrow scalar access is slow."""
    names = [*CHAIN_TYPE.names, "words"]
    counts = excerpts.value_lengths().to_numpy()
    for rows in iter_bounded_slices(lengths_to_offsets(counts), _GROUP_EXCERPTS):
        (*numeric_fields, packed_chains, words), offsets = _flatten_struct_fields(
            excerpts[rows]
        )
        columns = [
            *(field.tolist() for field in numeric_fields),
            map(list, packed_chains),
            words,
        ]
        records = [
            dict(zip(names, values, strict=True))
            for values in zip(*columns, strict=True)
        ]
        yield from (records[start:stop] for start, stop in pairwise(offsets.tolist()))


def _hash_windows_at(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the windows at the sorted ``starts``, skipping the words between windows."""
    counts = np.minimum(np.diff(starts, append=len(words)), width)
    window_words = words[concat_ranges(starts, counts)].astype(np.uint64)
    return hash_windows(window_words, width)[lengths_to_offsets(counts)[:-1]]


def _get_merged_span_bounds(
    span_starts: np.ndarray, span_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping sorted spans and return the merged bounds for each input span."""
    max_ends = np.maximum.accumulate(span_ends)
    is_new_run = span_starts > np.append(-1, max_ends)[:-1]
    run_idx = np.cumsum(is_new_run) - 1
    return span_starts[is_new_run][run_idx], max_ends[np.roll(is_new_run, -1)][run_idx]


def _build_seed_lists(
    hashes: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build each text's seed list, flagging the first occurrence of each hash in the text."""
    text_idx = get_parent_indices(offsets)
    order = np.lexsort((hashes, text_idx))
    is_first = np.empty(len(hashes), bool)
    is_first[order] = is_run_start(text_idx, hashes[order])
    columns = [hashes.view(np.int64), positions.astype(np.int32), is_first]
    return build_list_array(
        pa.StructArray.from_arrays(columns, fields=list(_SEED_TYPE)), offsets
    )


def _select_seeds(
    selector: Callable[..., tuple],
    texts: pa.Array,
    shared: pa.Array,
    passages: pa.Array,
) -> pa.Array:
    """Apply ``selector`` to batches of concatenated texts and return each text's seeds."""
    (words, offsets), seed_lists = flatten_pages(texts), []
    for rows in iter_bounded_slices(offsets, _GROUP_SIZE):
        batch_words = words[offsets[rows.start] : offsets[rows.stop]]
        bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
        fields, passage_offsets = _flatten_struct_fields(passages[rows])
        covered_spans = (
            np.column_stack(fields[:2])
            + bounds[get_parent_indices(passage_offsets), None]
        )
        hashes, starts = selector(
            batch_words, bounds, _unpack_spans(shared[rows], bounds[:-1]), covered_spans
        )
        seed_offsets = np.searchsorted(starts, bounds)
        seed_lists.append(
            _build_seed_lists(
                hashes, starts - bounds[get_parent_indices(seed_offsets)], seed_offsets
            )
        )
    return pa.concat_arrays(seed_lists)


def _build_seed_column(
    selector: Callable[..., tuple[np.ndarray, np.ndarray]],
) -> Column:
    """Build a seed column by applying ``selector`` to ``words``, ``shared`` and ``passages``."""

    @F.arrow_udf(from_arrow_type(pa.list_(_SEED_TYPE)))
    def extract_seeds(
        words: pa.Array, shared: pa.Array, passages: pa.Array
    ) -> pa.Array:
        return _select_seeds(selector, words, shared, passages)

    return extract_seeds("words", "shared", "passages")


@dataclass(frozen=True)
class PassageSearch:
    """Matching thresholds and seeding strategy for duplicate passage detection.

    A passage has at least ``min_words`` words and differs from its source by at most ``edit_rate``
    edits per word, with at most ``max_gap`` consecutive edits. It starts and ends where most words
    match, so unrelated words never pad a short duplicate to the minimum length. A seed starts at
    every word. Words are split on whitespace, and ASCII letters are lower-cased.
    """

    min_words: int = 50
    edit_rate: float = 0.2
    max_gap: int = 24

    def __post_init__(self):
        if self.min_words < 1 or not 0 <= self.edit_rate < 1:
            raise ValueError("a passage must have words, and fewer edits than words")

    def _intact_seeds(self, seed_words: int) -> int:
        """Return a lower bound on the number of unedited seeds in a minimum-length passage."""
        max_edited_seeds = seed_words * self.edit_rate * self.min_words
        return math.ceil(self.min_words - seed_words + 1 - max_edited_seeds - 1e-9)

    @cached_property
    def seed_words(self) -> int:
        """The largest seed length that guarantees every passage shares a seed with its source."""
        return max(
            size
            for size in range(1, self.min_words + 1)
            if self._intact_seeds(size) > 0
        )

    def hashed(self) -> Column:
        """Hash the words of ``text`` into pages of 32-bit hashes."""

        @F.arrow_udf(from_arrow_type(pa.list_(pa.binary())))
        def hash_words(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words in map(split_words, iter_text_batches(text_batches)):
                yield _paginate_words(
                    (words.hashes() >> 32).astype(np.uint32), words.offsets
                )

        return hash_words(F.col("text").cast("string"))

    def _open_windows(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        shared: np.ndarray,
        passages: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and starts of full-length candidate windows not yet fully covered."""
        counts = shared[:, 1] - shared[:, 0] - (self.min_words - self.seed_words)
        starts = concat_ranges(shared[:, 0], np.maximum(counts, 0))
        if len(starts):
            is_uncovered = _reduce_sliding_window(
                np.maximum, ~_build_span_mask(len(words), passages), self.min_words
            )
            starts = starts[is_uncovered[starts]]
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        return _hash_windows_at(words, starts, self.min_words), starts

    def full_seeds(self) -> Column:
        """Return full-length seeds of ``words``, given ``shared`` short seeds and ``passages``."""
        return _build_seed_column(self._open_windows)

    def _in_stretches(self, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag the sorted seeds in spans that could be passages with no other intact seeds.

        A candidate span covers at least ``min_words`` from first seed to last, with at most
        ``max_gap`` words between seeds. It never crosses the text boundaries in ``offsets``.
        """
        if not len(positions):
            return np.zeros(0, bool)
        ends = positions + self.seed_words
        missing_seeds = np.diff(positions) - 1
        # An edit breaks at most seed_words seeds, and a deletion adds half a word to the length.
        costs = np.ceil(missing_seeds / self.seed_words) * (1 - self.edit_rate / 2)
        is_new_text = is_run_start(
            get_parent_indices(np.searchsorted(positions, offsets))
        )[1:]
        costs[is_new_text | (positions[1:] - ends[:-1] > self.max_gap)] = ends[-1]
        edits = np.append(0, np.cumsum(costs))
        best_end_score = np.maximum.accumulate((self.edit_rate * ends - edits)[::-1])[
            ::-1
        ]
        stops = np.searchsorted(
            -best_end_score, edits - self.edit_rate * positions + 1e-3
        )
        starts = np.flatnonzero(ends[stops - 1] - positions >= self.min_words)
        return _build_span_mask(
            len(positions), np.column_stack([starts, stops[starts]])
        )

    def _open_seeds(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        shared: np.ndarray,
        passages: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and starts of shared seeds in the remaining candidate spans."""
        starts = concat_ranges(shared[:, 0], shared[:, 1] - shared[:, 0])
        if len(passages):
            is_uncovered = _reduce_sliding_window(
                np.maximum, ~_build_span_mask(len(words), passages), self.seed_words
            )
            starts = starts[is_uncovered[starts]]
        starts = starts[self._in_stretches(starts, offsets)]
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        return _hash_windows_at(words, starts, self.seed_words), starts

    def open_seeds(self) -> Column:
        """Return the ``shared`` seeds of ``words`` that may match beyond the known ``passages``."""
        return _build_seed_column(self._open_seeds)

    def links(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash and positions of each seed pair that could be consecutive in a passage.

        ``seeds`` holds sorted ``(position, kind)`` rows. Seeds found in the same set of documents
        have the same kind, so a common line yields one link regardless of its length.
        """
        positions = seeds[:, 0]
        kinds = seeds[:, 1].view(np.uint64)
        ends = positions + self.seed_words
        next_idx = np.searchsorted(positions, ends)
        counts = (
            np.searchsorted(positions, ends + self.seed_words + self.max_gap) - next_idx
        )
        left = np.arange(len(seeds)).repeat(counts)
        right = concat_ranges(next_idx, counts)
        # A 48-bit hash is enough, since a collision only adds a comparison.
        hashes = mix64(kinds[left] * GOLDEN_GAMMA + kinds[right]) >> 16
        return hashes.view(np.int64), positions[left], positions[right]

    def _probes(self, seeds: np.ndarray, shared: np.ndarray) -> list[tuple]:
        hashes, left_pos, right_pos = self.links(seeds)
        link_rows = shared.take(
            np.searchsorted(shared[:, 0], hashes), axis=0, mode="clip"
        )
        is_shared = link_rows[:, 0] == hashes
        (hashes, doc_freqs), left_pos, right_pos = (
            link_rows[is_shared].T,
            left_pos[is_shared],
            right_pos[is_shared],
        )
        is_probe = doc_freqs <= _RARE_HOLDERS
        max_doc_freq = _RARE_HOLDERS
        pending = np.flatnonzero(~is_probe)
        while len(pending):
            max_doc_freq *= 2
            min_length = self.min_words * (
                1 - self.edit_rate * (max_doc_freq <= FEW_HOLDERS)
            )
            first, last = _get_merged_span_bounds(left_pos[pending], right_pos[pending])
            pending = pending[last + self.seed_words - first >= min_length]
            is_probe[pending] = doc_freqs[pending] <= max_doc_freq
            pending = pending[~is_probe[pending]]
        columns = (
            column[is_probe].tolist()
            for column in (hashes, *_get_merged_span_bounds(left_pos, right_pos))
        )
        return sorted(set(zip(*columns, strict=True)))

    def probes(self) -> Column:
        """Select the rarest shared ``links`` of ``seeds`` until the rest cannot form a passage.

        Links rank identically in all documents, so a passage's rarest link is a probe in both
        copies. Each probe includes the ``first`` and ``last`` seed reachable through shared links.
        """

        @F.arrow_udf(from_arrow_type(pa.list_(_PROBE_TYPE)))
        def select_probes(seeds: pa.Array, links: pa.Array) -> pa.Array:
            probe_lists = map(
                self._probes,
                struct_lists_to_matrices(seeds),
                struct_lists_to_matrices(links),
            )
            return pa.array(list(probe_lists), pa.list_(_PROBE_TYPE))

        return select_probes("seeds", "links")

    def chain(self, matches: np.ndarray, seed_words: int) -> Iterator[tuple]:
        """Yield chains of matches, grouped by the source pages their alignment may need.

        Each match row holds the keys identifying a text pair, followed by its position in each
        text. Chains with too few matched words to form a passage are discarded as spurious.
        """
        min_matched_words = self._intact_seeds(self.seed_words) + self.seed_words - 1
        if len(matches) * seed_words < min_matched_words:
            return
        *keys, x, y = matches.T
        matches = matches[np.lexsort((x, x - y, *keys[::-1]))]
        *keys, x, y = matches.T
        is_new_run = is_run_start(*keys, x - y) | (np.diff(x, prepend=0) > seed_words)
        lengths = x[np.roll(is_new_run, -1)] + seed_words - x[is_new_run]
        merged = np.column_stack([x[is_new_run], y[is_new_run], lengths])
        pairs = matches[is_new_run, :-2]
        margin = 2 * self.min_words
        pair_idx = np.cumsum(is_run_start(*pairs.T))
        has_enough_words = np.bincount(pair_idx, lengths)[pair_idx] >= min_matched_words
        pairs = pairs[has_enough_words]
        merged = merged[has_enough_words]
        for pair_rows in iter_run_slices(*pairs.T):
            excerpts = defaultdict(list)
            for chain in chains(sorted(map(Match._make, merged[pair_rows].tolist()))):
                if sum(match.length for match in chain) < min_matched_words:
                    continue
                first_page = max(chain[0].y - margin, 0) // PAGE_WORDS
                last_page = (chain[-1].y + chain[-1].length + margin) // PAGE_WORDS
                relative_matches = [
                    (match.x, match.y - first_page * PAGE_WORDS, match.length)
                    for match in chain
                ]
                excerpts[first_page, last_page + 1 - first_page].append(
                    np.array(relative_matches, np.int32).tobytes()
                )
            for page_range, packed_chains in excerpts.items():
                yield *pairs[pair_rows.start].tolist(), *page_range, sorted(
                    packed_chains
                )

    def chain_lists(
        self, matches: Sequence[np.ndarray], offsets: np.ndarray, seed_words: int
    ) -> pa.Array:
        """Build each text's chains from flat source id, position and source position columns."""
        chains_by_text = [[] for _ in offsets[1:]]
        for rows in iter_bounded_slices(offsets, _GROUP_SIZE):
            bounds = offsets[rows.start : rows.stop + 1]
            columns = (column[bounds[0] : bounds[-1]] for column in matches)
            for record in self.chain(
                np.column_stack([get_parent_indices(bounds), *columns]), seed_words
            ):
                chains_by_text[rows.start + record[0]].append(record[1:])
        return pa.array(chains_by_text, pa.list_(CHAIN_TYPE))

    def chained(self, seed_words: int) -> Column:
        """Chain each document's ``matches``, given seeds of length ``seed_words``."""

        @F.arrow_udf(from_arrow_type(pa.list_(CHAIN_TYPE)))
        def chain_matches(matches: pa.Array) -> pa.Array:
            return self.chain_lists(*_flatten_struct_fields(matches), seed_words)

        return chain_matches("matches")

    def _may_repeat(
        self, words: np.ndarray, chain: list[list[int]], source: memoryview
    ) -> bool:
        """Check whether a span near the chain has enough bag-of-words overlap with the source.

        Each word missing from the source costs an edit, so such words make up at most ``edit_rate``
        of a passage. This also bounds how much longer than the source the passage can be.
        """
        if any(length >= self.min_words for _, _, length in chain):
            return True
        max_length = math.ceil(len(source) / (1 - self.edit_rate))
        context = words[max(chain[0][0] - max_length, 0) : chain[-1][0] + max_length]
        sorted_source = np.sort(source)
        is_unmatched = (
            sorted_source.take(sorted_source.searchsorted(context), mode="clip")
            != context
        )
        edit_budget = self.edit_rate * np.arange(len(context) + 1) - lengths_to_offsets(
            is_unmatched
        )
        running_min = np.minimum.accumulate(edit_budget[: -self.min_words])
        return bool((edit_budget[self.min_words :] > running_min - 1e-3).any())

    def _align(self, words: np.ndarray, excerpts: list[dict]) -> list[tuple]:
        """Align chains into passages, longest excerpts first, skipping chains already covered."""
        passages = []
        is_covered = np.zeros(len(words), bool)
        excerpts.sort(key=lambda e: (-e["pages"], *map(e.get, CHAIN_TYPE.names)))
        for excerpt, matches in (
            (e, matches) for e in excerpts for matches in e["chains"]
        ):
            chain = np.frombuffer(matches, np.int32).reshape(-1, 3).tolist()
            if all(is_covered[x : x + length].all() for x, _, length in chain):
                continue
            source = memoryview(b"".join(excerpt["words"])).cast("I")
            if not self._may_repeat(words, chain, source):
                continue
            source_offset = excerpt["first_page"] * PAGE_WORDS
            alignments = align(
                chain, memoryview(words), source, self.edit_rate, self.max_gap
            )
            alignments = extend_alignments(
                alignments, memoryview(words), source, self.edit_rate, self.min_words
            )
            for x, x_end, y, y_end, edits in alignments:
                is_covered[x:x_end] = True
                passage = (
                    x,
                    x_end,
                    excerpt["source_id"],
                    y + source_offset,
                    y_end + source_offset,
                    edits,
                )
                passages.append(passage)
        return passages

    def aligned(self) -> Column:
        """Return the passages found by aligning ``words`` to the ``excerpts`` around its chains."""

        @F.arrow_udf(from_arrow_type(pa.list_(PASSAGE_TYPE)))
        def align_excerpts(words: pa.Array, excerpts: pa.Array) -> pa.Array:
            pairs = zip(
                _get_word_arrays(words), _iter_excerpt_lists(excerpts), strict=True
            )
            passage_lists = [
                self._align(doc_words, doc_excerpts)
                for doc_words, doc_excerpts in pairs
            ]
            return pa.array(passage_lists, pa.list_(PASSAGE_TYPE))

        return align_excerpts("words", "excerpts")
