"""Test sequence packing against the reference tokenizer and a sequential deficit round-robin."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payops.llm.byte_bpe import ByteBpe
from payops.llm.packing import (
    CREDITS_PER_TOKEN,
    Schedule,
    pack_documents,
    compute_partition_counts,
    assemble_sequences,
)
from payops.llm.queries import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe.load(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, length))
        for length in [9000, *rng.choices(range(1, 90), k=200)]
    ]
    source = F.element_at(
        F.lit(["a", "a", "b", "c", None]), (F.col("doc_id") % 5 + 1).cast("int")
    )
    docs = documents(spark, enumerate(texts + EDGE_CASE_TEXTS)).withColumn(
        "source", source
    )
    return with_conflicting_columns(docs)


def test_token_ids_match_reference_tokenizer(spark, tokenizer, ids_of):
    rng = random.Random(0)
    chars = [chr(code) for code in range(0x900)]
    texts = [*EDGE_CASE_TEXTS, "".join(f"a{c}b 1{c}2 {c}{c}  .{c} \n" for c in chars)]
    texts += ["".join(rng.choices("ab's  \n\n\t  \u0085é<1", k=30)) for _ in range(500)]
    docs = documents(spark, enumerate(texts))
    for text, ids in docs.select("text", tokenizer.encode("text", 0)).collect():
        assert np.frombuffer(ids, tokenizer.id_type).tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("weights", [[500, 37, 0, 3, 90], [1, 30, 5, 0.01, 2]])
def test_closed_form_matches_sequential_deficit_round_robin(weights):
    totals = np.array([500, 37, 0, 3, 90])
    schedule = Schedule.of(totals, np.array(weights, float), 16)
    stream = []
    deficits = np.zeros(5, int)
    served = np.zeros(5, int)
    while len(stream) < totals.sum():
        for queue in range(5):
            deficits[queue] += schedule.quanta[queue]
            while (
                deficits[queue] >= CREDITS_PER_TOKEN and served[queue] < totals[queue]
            ):
                stream.append((queue, served[queue]))
                deficits[queue] -= CREDITS_PER_TOKEN
                served[queue] += 1
    assert schedule.position(*np.array(stream).T).tolist() == list(range(len(stream)))


def count_mixture_per_window(segments) -> list[Counter]:
    windows = defaultdict(Counter)
    for segment in segments:
        windows[segment.sequence_id][segment.source] += segment.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


def test_packs_each_token_once_and_preserves_source_mixture_per_window(
    mixed, tokenizer, ids_of
):
    packed_df = pack_documents(mixed, tokenizer, window=256)
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    ids_by_doc, position = defaultdict(list), 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 256)
        assert segment.start == len(ids_by_doc[segment.doc_id])
        assert 0 < segment.length == len(segment.ids) // 4 <= 256 - segment.offset
        ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
        position += segment.length
    assert ids_by_doc == {doc.doc_id: ids_of(doc.text) for doc in mixed.collect()}
    assert all(
        segment.doc_tokens == len(ids_by_doc[segment.doc_id]) for segment in segments
    )

    totals = sum(count_mixture_per_window(segments), Counter())
    for window in count_mixture_per_window(segments)[:-1]:
        assert all(
            abs(window[source] - 256 * totals[source] / position) < 4
            for source in totals
        )
    sequence_bytes = b"".join(
        row.ids
        for row in sorted(assemble_sequences(packed_df, 256, pad_id=7).collect())
    )
    assert sequence_bytes == b"".join(
        segment.ids for segment in segments
    ) + b"\7\0\0\0" * (-position % 256)
    assert set(
        pack_documents(mixed.repartition(5), tokenizer, window=256).collect()
    ) == set(segments)


def test_weights_apply_until_source_is_exhausted(mixed, tokenizer):
    weights = {"b": 0.5, "c": 0.25}
    windows = count_mixture_per_window(
        pack_documents(
            mixed, tokenizer, window=128, weights=weights, max_queues=2
        ).collect()
    )
    assert all(
        (window["b"], window["c"], window["a"] + window[None]) == (64, 32, 32)
        for window in windows[:20]
    )
    assert not windows[-2]["b"] and {window.total() for window in windows[:-1]} == {128}
    with pytest.raises(ValueError, match="weights"):
        pack_documents(mixed, tokenizer, weights={"a": 0.8, "b": 0.8})


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None)]).withColumn(
        "source", F.lit(None)
    )
    segments = pack_documents(docs, tokenizer).collect()
    assert Counter((segment.doc_id, segment.length) for segment in segments) == {
        (1, 2): 2,
        (None, 1): 1,
    }
    assert max(segment.offset + segment.length for segment in segments) == 5
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


@pytest.mark.parametrize("tokens", [10**7, 10**10, 3 * 10**13])
def test_skewed_source_gets_more_partitions_and_total_is_bounded(tokens):
    totals = np.array([tokens // 3, *[tokens // 90] * 60, 1, 0])
    partition_counts = compute_partition_counts(totals)
    partition_sizes = (totals / partition_counts)[:-2]
    assert partition_counts.min() == 1 and partition_counts.sum() <= (1 << 18) + len(
        totals
    )
    assert partition_sizes.max() < 1.1 * partition_sizes.min()
