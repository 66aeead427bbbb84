"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from payops.llm.arrays import (
    build_binary_array,
    byte_parts,
    build_list_array,
    reduce_lists,
)
from payops.llm.batches import small_batch_udf, release_memory
from payops.llm.documents import sanitise_text
from payops.llm.segments import BATCH_BYTES, SegmentCache
from payops.llm.words import WHITE_SPACE, iter_text_batches

# Split pattern used by the byte-level pre-tokenizer.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The separator contains a segment boundary, so it can never appear inside a segment.
_SEPARATOR = "<|next segment|>"

_MAX_PLAIN_LENGTH = 256
_MIN_THREE_BYTE_LEAD = 0xE0


def _build_byte_decoder() -> dict[int, int]:
    """Map each code point in the byte-level BPE alphabet to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Find segment boundaries: ASCII whitespace that is known to follow non-whitespace.

    No token spans these positions.
    """
    positions = np.flatnonzero((data[1:] <= 0x20) & (data[:-1] > 0x20)) + 1
    second_last, third_last = (
        data.take(positions - lookback, mode="clip") for lookback in (2, 3)
    )
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    may_follow_space = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    return positions[np.isin(data[positions], list(WHITE_SPACE)) & ~may_follow_space]


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer definition and its vocabulary, mapping token bytes to ranks."""

    definition: str
    ranks: dict[bytes, int]
    size: int

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a tokenizer file on the driver; executors do not need access to it."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        vocabulary = config["model"]["vocab"]
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
            and all(
                token["content"].startswith("<")
                and len(token["content"].split()) == 1
                and not (token["lstrip"] or token["rstrip"])
                for token in config["added_tokens"]
            )
        )
        merges = config["model"]["merges"] if is_supported else []
        merged_ids = [vocabulary["".join(pair).replace(" ", "")] for pair in merges]
        if not is_supported or merged_ids != sorted(merged_ids):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with ids in order of merging"
            )
        byte_decoder = _build_byte_decoder()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        added_ids = [token["id"] for token in config["added_tokens"]]
        return cls(definition, ranks, max([*ranks.values(), *added_ids]) + 1)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def _segment_encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Build a segment encoder that uses tiktoken where it is known to match ``tokenizers``.

        tiktoken applies the same merges several times faster. Segments fall back to ``tokenizers``
        if they are long, may contain an added token, or have characters at or above U+0800, which
        the two libraries may classify differently.
        """
        bulk_encoder = tiktoken.Encoding(
            "bulk",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={_SEPARATOR: self.size},
        )
        get_fallback_tokenizer = cache(lambda: Tokenizer.from_str(self.definition))

        def encode_segments(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            (data, offsets), texts = byte_parts(segments), segments.cast(pa.string())
            needs_fallback = (data >= _MIN_THREE_BYTE_LEAD) | (data == ord("<"))
            needs_fallback = reduce_lists(np.logical_or, needs_fallback, offsets)
            needs_fallback |= np.diff(offsets) > _MAX_PLAIN_LENGTH
            bulk_texts = build_list_array(
                pc.if_else(needs_fallback, "", texts), np.array([0, len(texts)])
            )
            joined_text = pc.binary_join(bulk_texts, _SEPARATOR)[0].as_py() + _SEPARATOR
            ids = bulk_encoder.encode_to_numpy(joined_text, allowed_special="all")
            if needs_fallback.any():
                fallback_ids = [
                    get_fallback_tokenizer().encode(text, add_special_tokens=False).ids
                    for text in texts.filter(needs_fallback).to_pylist()
                ]
                insert_positions = np.flatnonzero(ids == self.size)[needs_fallback]
                ids = np.insert(
                    ids,
                    insert_positions.repeat(list(map(len, fallback_ids))),
                    np.concatenate(fallback_ids),
                )
            separator_positions = np.flatnonzero(ids == self.size)
            return np.delete(ids, separator_positions), np.append(
                0, separator_positions - np.arange(len(separator_positions))
            )

        return encode_segments

    def encode(self, text: Column | str, eos_id: int) -> Column:
        """Encode text as token ids followed by ``eos_id``, packed as ``id_type`` bytes.

        Null text is treated as an empty string.
        """
        if not 0 <= eos_id < self.size:
            raise ValueError(f"the vocabulary has no id {eos_id}")

        @small_batch_udf("binary")
        def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segment_cache = SegmentCache(self._segment_encoder())
            for data, offsets in map(
                byte_parts, iter_text_batches(batches, BATCH_BYTES)
            ):
                release_memory()
                ids, offsets = segment_cache.encode(data, offsets, _cuts(data))
                ids_with_eos = np.insert(ids.astype(self.id_type), offsets[1:], eos_id)
                yield build_binary_array(
                    ids_with_eos, offsets + np.arange(len(offsets))
                )
            del segment_cache
            release_memory()

        return tokenize_udf(sanitise_text(text))
