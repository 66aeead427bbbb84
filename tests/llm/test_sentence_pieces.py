"""Test that encoding and decoding match the SentencePiece library."""

import random
import struct

import numpy as np
import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from payops.llm.lattice import build_suffix_array
from payops.llm.queries import document_pieces, read_table, get_tokenizer_path
from payops.llm.sentence_pieces import PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel.load(path)


def build_synthetic_model(
    model_type: int, scores: dict[str, float], byte_fallback: bool = True
) -> bytes:
    """Build a protobuf-encoded SentencePiece model with a synthetic vocabulary."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    return b"".join(
        [*pieces, trainer_spec, encode_field(3, encode_field(1, b"identity"))]
    )


def assert_matches_sentencepiece(spark, model, path, texts):
    reference = SentencePieceProcessor(model_file=str(path))
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    round_trip_df = docs_df.select("text", model.encode("text").alias("own")).select(
        "*", model.decode("own")
    )
    rows = round_trip_df.collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == reference.encode(text or "")
        assert decoded == reference.decode(ids)


@pytest.mark.parametrize("depth", [3, 8, 9, 40])
def test_suffix_array_is_sorted_to_requested_depth(depth):
    data = bytes(random.Random(0).choices(b"\x00aa\xff", k=300)) + b"ab" * 60
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    suffixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and suffixes == sorted(
        suffixes
    )


def test_edge_case_random_and_long_texts_match_sentencepiece(spark, model, path):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_file=path)
    random_texts = [
        reference.decode(rng.choices(range(259, 32_000), k=30)) for _ in range(300)
    ]
    repetitive_texts = ["".join(rng.choices("a  e-=▁\n", k=60)) for _ in range(300)]
    long_texts = [
        " ".join(generate_words(rng, 100_000)),
        "".join(generate_words(rng, 3000)),
    ]
    assert_matches_sentencepiece(
        spark,
        model,
        path,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *random_texts,
            *repetitive_texts,
            *long_texts,
        ],
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_models_with_tied_and_unordered_scores(spark, tmp_path, kind):
    rng = random.Random(kind)
    multi_char_pieces = [
        rng.choice("▁ab") + "".join(rng.choices("ab", k=1 + n % 4)) for n in range(45)
    ]
    path = tmp_path / "made_up.model"
    path.write_bytes(
        build_synthetic_model(
            kind, {piece: -rng.randint(1, 6) for piece in [*"▁ab", *multi_char_pieces]}
        )
    )
    texts = ["".join(rng.choices("aaabbb é", k=40)) for _ in range(300)]
    assert_matches_sentencepiece(spark, PieceModel.load(path), path, texts)


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        build_synthetic_model(UNIGRAM, {"a": -1}, byte_fallback=False)
    )
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(tmp_path / "lossy.model")


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, path):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_file=path)
    id_lists = [
        None,
        [],
        [1],
        [1, 272, 2],
        [0, 272],
        [35, 272],
        [229, 153],
        [229, 153, 272],
    ]
    id_lists += [rng.choices(range(3, 400), k=rng.randrange(6)) for _ in range(300)]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    for ids, text in ids_df.select("ids", model.decode("ids")).collect():
        assert text == (reference.decode(ids) if ids else "")
    invalid_ids_df = spark.createDataFrame([([5, None, 32_000],)], "ids array<int>")
    with pytest.raises(PythonException, match="not in the vocabulary"):
        invalid_ids_df.select(model.decode("ids")).collect()


def test_handles_all_empty_texts_and_empty_tables(spark, model, path):
    assert_matches_sentencepiece(spark, model, path, [None, ""])
    assert_matches_sentencepiece(spark, model, path, [])


def test_sample_documents_round_trip(spark, sample, path):
    texts = dict(
        read_table(spark, str(sample), "documents").select("doc_id", "text").collect()
    )
    reference = SentencePieceProcessor(model_file=path)
    tokenized_df = document_pieces(spark, str(sample))
    actual = {row.doc_id: (row.ids, row.round_trips) for row in tokenized_df.collect()}
    assert actual == {
        doc_id: (reference.encode(text), True) for doc_id, text in texts.items()
    }
