"""Vectorised tokenisation and word hashing that avoid creating a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payops.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    byte_parts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 18

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_batches(
    arrays: Iterable[pa.Array], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in batches of up to ``max_bytes``. Longer texts get their own batch."""
    for texts in arrays:
        for batch_slice in iter_bounded_slices(byte_parts(texts)[1], max_bytes):
            yield texts[batch_slice]


class WordBatch(NamedTuple):
    """A tokenised batch of texts. The words of text i have indices ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the concatenated texts.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = np.minimum(self.ends - self.starts, max_bytes or len(self.data))
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(7), strides=(1,)
        )
        hashes = mix64(
            uint64_view[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_indices] - 1) // 8
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        block_sizes = np.minimum(
            np.repeat(lengths[long_indices], tail_block_counts) - block_offsets, 8
        )
        tail_blocks = (
            uint64_view[
                np.repeat(self.starts[long_indices], tail_block_counts) + block_offsets
            ]
            & _LEADING_BYTE_MASKS[block_sizes]
        )
        tail_blocks = mix64(mix64(tail_blocks) + block_offsets.view(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
) -> WordBatch:
    """Split texts into words on any byte in ``separators``. ``fold_case`` lowercases ASCII only."""
    data, offsets = byte_parts(texts)
    data = data.tobytes().lower() if fold_case else data.tobytes()
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = np.frombuffer(data.translate(is_word_byte.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordBatch(data, starts, ends, np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def pad_lists(
    values: np.ndarray, offsets: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``padding`` zeros before, between and after the lists.

    Returns the padded values and each list's new start index. A window of ``padding + 1`` values
    never spans two lists.
    """
    starts = offsets[:-1] + padding * np.arange(1, len(offsets))
    padded = np.zeros(
        (len(values) + padding * len(offsets), *values.shape[1:]), values.dtype
    )
    padded[concat_ranges(starts, np.diff(offsets))] = values
    return padded, starts
