"""Serialise arrays as compressed shuffle messages of ``address``, ``sender`` and ``payload``.

Shuffling one row per token would cost several times the corpus size. Each message instead batches
everything one task sends to one receiver, at a few bytes per entry.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from payops.llm.arrays import lengths_to_offsets, iter_run_slices

MESSAGE_SCHEMA = "address long, sender long, payload binary"

# Per-array header: dtype code, element count and compressed size in bytes.
_HEADER_FORMAT = "<cqq"


def serialise_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise 1-D arrays, downcasting non-negative integers and compressing by byte plane."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for values in arrays:
        if values.dtype.kind in "iu" and values.min(initial=0) >= 0:
            values = values.astype(np.min_scalar_type(values.max(initial=0)))
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        stream = compressor.compressobj(size=values.nbytes)
        blocks = [
            stream.compress(plane.copy())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        compressed = b"".join([*blocks, stream.flush()])
        parts += [
            struct.pack(
                _HEADER_FORMAT, values.dtype.char.encode(), len(values), len(compressed)
            ),
            compressed,
        ]
    return b"".join(parts)


def deserialise_arrays(payload: bytes | pa.Buffer) -> Iterator[np.ndarray]:
    """Lazily deserialise the arrays in a payload, casting integers to int64."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(payload):
        dtype_code, count, size = struct.unpack_from(_HEADER_FORMAT, payload, offset)
        values = np.empty(count, dtype_code.decode())
        offset = offset + struct.calcsize(_HEADER_FORMAT) + size
        planes = np.frombuffer(
            decompressor.decompress(payload[offset - size : offset]), np.uint8
        )
        for byte_idx, plane in enumerate(planes.reshape(values.itemsize, count)):
            values.view(np.uint8)[byte_idx :: values.itemsize] = plane
        yield values.astype(np.int64) if values.dtype.kind in "iu" else values


def build_messages(sender: int, payloads: Iterable[tuple[int, bytes]]) -> pa.Table:
    """Build a message table from one sender's ``(address, payload)`` pairs."""
    payloads = list(payloads)
    return pa.table(
        {
            "address": pa.array([address for address, _ in payloads], pa.int64()),
            "sender": pa.array([sender] * len(payloads), pa.int64()),
            "payload": pa.array([payload for _, payload in payloads], pa.binary()),
        }
    )


def split_by_address(
    addresses: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield the address and serialised column slices for each run of equal addresses."""
    for rows in iter_run_slices(addresses):
        yield int(addresses[rows.start]), serialise_arrays(
            *(column[rows] for column in columns)
        )


def _concat_payloads(
    payloads: Sequence[pa.Buffer], dtypes: Sequence[type | np.dtype]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode payloads one at a time, returning their entry counts and concatenated columns."""
    lengths = np.array(
        [struct.unpack_from(_HEADER_FORMAT, payload)[1] for payload in payloads]
    )
    offsets = lengths_to_offsets(lengths)
    columns = [np.empty(offsets[-1], dtype) for dtype in dtypes]
    for payload, start, stop in zip(payloads, offsets[:-1], offsets[1:], strict=True):
        for column, values in zip(
            columns, deserialise_arrays(payload.to_pybytes()), strict=True
        ):
            column[start:stop] = values
    return lengths, columns


def gather_messages(messages: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Concatenate messages in sender order, returning each entry's sender and the columns."""
    senders = messages["sender"].to_numpy()
    order = np.argsort(senders, kind="stable")
    payloads = [messages["payload"][row].as_buffer() for row in order]
    lengths, columns = _concat_payloads(
        payloads, [values.dtype for values in deserialise_arrays(payloads[0])]
    )
    return senders[order].repeat(lengths), columns


def gather_typed_columns(messages: pa.Table, *dtypes: type) -> list[np.ndarray]:
    """Concatenate messages in arrival order into equal-length columns of the given dtypes."""
    return _concat_payloads(
        [payload.as_buffer() for payload in messages["payload"]], dtypes
    )[1]
