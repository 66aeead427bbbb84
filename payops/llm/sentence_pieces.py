"""SentencePiece encoding and decoding, with token ids identical to the reference library's.

The library is only used to load the model and normalise text. Pieces are matched with a suffix
array (``lattice``); a unigram model then selects the highest-scoring path, and a BPE model selects
the path that its merges would produce (``merges``).
"""

import codecs
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from payops.llm.arrays import (
    iter_bounded_slices,
    byte_parts,
    build_list_array,
    get_values_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from payops.llm.batches import small_batch_udf
from payops.llm.documents import sanitise_text
from payops.llm.lattice import Lattice, Patterns
from payops.llm.merges import Merges
from payops.llm.segments import BATCH_BYTES, SegmentCache
from payops.llm.words import iter_text_batches

SPACE_MARK = "▁"

_INDEX_BATCH_BYTES = 1 << 17
_DECODE_BATCH_SIZE = 1 << 16


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with byte fallback whose pieces do not span words."""

    serialised: bytes
    patterns: Patterns
    scores: np.ndarray
    merges: Merges | None
    byte_ids: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file on the driver; executors do not need access to the file."""
        serialised = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialised)
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                pieces[piece.replace(SPACE_MARK, " ")] = piece_id
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        spans_words = any(" " in piece.lstrip(" ") for piece in pieces)
        if (
            len(byte_ids) < 256
            or spans_words
            or not set("".join(pieces)) <= pieces.keys()
        ):
            raise ValueError(
                f"{path} needs byte fallback, and pieces that are parts of one word"
            )

        scores = np.array(processor.get_score(list(range(len(processor)))))
        try:
            processor.nbest_encode("a", nbest_size=1)
            merges = None
        except RuntimeError:
            merges = Merges.of(pieces, scores)
        is_word_start = np.zeros(len(processor), bool)
        if processor.normalize("a").startswith(SPACE_MARK):
            is_word_start[
                [
                    piece_id
                    for piece, piece_id in pieces.items()
                    if piece.startswith(" ")
                ]
            ] = True
        reachable_pieces = {
            surfaces[piece_id]: piece_id
            for piece_id in pieces.values()
            if not merges or merges.is_reachable[piece_id]
        }
        byte_to_id = np.array([byte_ids[byte] for byte in range(256)])
        patterns = Patterns.of(reachable_pieces)
        return cls(
            serialised,
            patterns,
            scores,
            merges,
            byte_to_id,
            pa.array(surfaces),
            is_word_start,
        )

    def _segment_encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        lengths = np.diff(byte_parts(self.surfaces)[1])
        is_valid_pair = self.merges.remembering() if self.merges else None

        def encode(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, counts = [], []
            for data, offsets in map(
                byte_parts, iter_text_batches([segments], _INDEX_BATCH_BYTES)
            ):
                lattice = Lattice.of(data, offsets, self.patterns)
                last_piece_ids = np.append(0, self.byte_ids[data])
                if is_valid_pair:
                    lattice.relax_merges(last_piece_ids, is_valid_pair)
                else:
                    lattice.relax_scores(last_piece_ids, self.scores)
                ends = lattice.path_ends(last_piece_ids, lengths)
                ids.append(last_piece_ids[ends].astype(np.int32))
                counts.append(np.diff(np.searchsorted(ends, offsets, "right")))
            return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

        return encode

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as token ids. Null or empty text gives an empty array."""

        @small_batch_udf("array<int>")
        def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=self.serialised)
            cache = SegmentCache(self._segment_encoder())
            for texts in iter_text_batches(batches, BATCH_BYTES):
                normalised = (processor.normalize(text.as_py()) for text in texts)
                unescaped = pa.array(
                    (text.replace(SPACE_MARK, " ") for text in normalised), pa.string()
                )
                data, offsets = byte_parts(unescaped)
                is_space = data == ord(" ")
                segment_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
                yield build_list_array(*cache.encode(data, offsets, segment_starts))

        return piece_ids(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode arrays of token ids to text. A null array decodes to an empty string.

        Control ids are skipped, and each invalid UTF-8 byte is replaced with U+FFFD. A null or
        out-of-vocabulary id fails the job. As in the library, U+2581 becomes a space.
        """
        (surfaces, surface_offsets), is_word_start = (
            byte_parts(self.surfaces),
            self.opens_word,
        )

        def decode_batch(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
            if not ((ids >= 0) & (ids < len(is_word_start))).all():
                raise ValueError("an id is null or not in the vocabulary")
            starts = surface_offsets[ids]
            lengths = np.diff(surface_offsets)[ids]
            piece_offsets = lengths_to_offsets(lengths)
            data = surfaces[concat_ranges(starts, lengths)].tobytes()
            text_offsets = piece_offsets[offsets]
            # Strip the dummy prefix space added by encoding from each text's first non-empty piece.
            first_pieces = (
                np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
            )
            has_prefix = np.append(is_word_start[ids], False)[first_pieces]
            spans = zip(
                (text_offsets[:-1] + has_prefix).tolist(),
                text_offsets[1:].tolist(),
                strict=True,
            )
            texts = [
                data[start:stop].decode(errors="replace-each-byte")
                for start, stop in spans
            ]
            return pa.array(texts, pa.string())

        @small_batch_udf("string")
        def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codecs.register_error("replace-each-byte", _replace_each_byte)
            for batch in batches:
                for rows in iter_bounded_slices(
                    get_values_and_offsets(batch)[1], _DECODE_BATCH_SIZE
                ):
                    yield decode_batch(*get_values_and_offsets(batch[rows]))

        return piece_text(ids)
