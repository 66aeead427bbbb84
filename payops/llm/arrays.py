"""NumPy helpers for ragged arrays: lists stored as a flat array of values plus offsets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def split_lists(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split the flat values into one view per list."""
    return np.split(values, offsets[1:-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``, returning 0 for empty lists."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    reduced[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return reduced


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def iter_run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Return an iterator with one slice per run of consecutive equal rows."""
    bounds = [*np.flatnonzero(is_run_start(*columns)).tolist(), len(columns[0])]
    return map(slice, bounds, bounds[1:])


def _encode_sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row of small non-negative integers as one order-preserving sort key."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max()) + 1
        if keys.max() >= (1 << 63) // radix - 1:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += column
    return keys


def argsort_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Argsort rows of small non-negative integers; also return the sorted rows' run-start mask."""
    keys = _encode_sort_keys(columns)
    index_bits = len(keys).bit_length()
    if keys.max() >> 63 - index_bits:
        order = np.argsort(keys)
        return order, is_run_start(keys[order])
    # Pack row indices into the low bits when they fit: sort is several times faster than argsort.
    keys = np.sort(keys << index_bits | np.arange(len(keys)))
    return keys & (1 << index_bits) - 1, is_run_start(keys >> index_bits)


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct row, in sorted order, and each row's code."""
    order, run_start_mask = argsort_rows(*columns)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(run_start_mask) - 1
    return order[run_start_mask], codes


def iter_bounded_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive lists containing at most ``max_values`` values in total.

    A list that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def get_values_and_offsets(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    lists = _combine_chunks(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def struct_lists_to_matrices(lists: pa.Array) -> list[np.ndarray]:
    """Convert each list of integer structs to a matrix with one column per field."""
    fields = [field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()]
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return split_lists(np.column_stack(fields), lengths_to_offsets(lengths))


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_parts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column, treating nulls as empty."""
    column = _combine_chunks(column)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    is_large = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each list."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
