"""Cache tokenisation results so that repeated text segments are not re-encoded.

A segment is a span of text, usually a word and its leading space, whose boundaries no token
crosses. Most segments in a corpus repeat, so each task caches their token ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payops.llm.arrays import (
    build_binary_array,
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)

# Large enough that most segments in a batch are duplicates.
BATCH_BYTES = 1 << 21

# Lookups use many times the size of the cached segments, so the cache is cleared at this limit.
_CACHE_BYTES = 1 << 22
_GATHER_BATCH_SIZE = 1 << 16


class SegmentCache:
    """Memoises ``encode``, which maps a binary array of segments to token ids and offsets."""

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _entries(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and inserting any cache misses."""
        if self._known.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(distinct_segments, self._known)
        misses = distinct_segments.filter(cache_indices.is_null())
        entries = cache_indices.fill_null(-1).to_numpy().copy()
        entries[entries < 0] = len(self._known) + np.arange(len(misses))
        if len(misses):
            ids, offsets = self._encode(misses)
            self._known = pa.concat_arrays([self._known, misses])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        return entries

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, segment_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the text bytes at ``segment_starts`` and return token ids and per-text offsets."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[segment_starts] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = build_binary_array(data, boundaries).dictionary_encode()
        entries = self._entries(segments.dictionary)[segments.indices.to_numpy()]
        token_offsets = lengths_to_offsets(np.diff(self._offsets)[entries])
        ids = np.empty(token_offsets[-1], np.int32)
        for batch in iter_bounded_slices(token_offsets, _GATHER_BATCH_SIZE):
            batch_offsets = token_offsets[batch.start : batch.stop + 1]
            gather_indices = concat_ranges(
                self._offsets[entries[batch]], np.diff(batch_offsets)
            )
            ids[batch_offsets[0] : batch_offsets[-1]] = self._ids[gather_indices]
        return ids, token_offsets[np.searchsorted(boundaries, offsets)]
