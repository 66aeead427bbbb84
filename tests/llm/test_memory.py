"""Test the peak memory a Python worker uses to process a batch."""

import tracemalloc
from collections.abc import Callable
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa

from payops.llm.language_model import _ModelSpec
from payops.llm.parcels import gather_messages, serialise_arrays, build_messages
from payops.llm.passage_search import _paginate_words
from payops.llm.seed_index import _match_first_occurrences, _build_seed_messages
from payops.llm.words import hash_windows


def test_builds_all_seeds_for_batch_with_bounded_memory():
    lengths = [0, 3, 4, 100_000, *[500] * 2000, 2]
    offsets = np.cumsum([0, *lengths])
    words = np.random.default_rng(0).integers(
        1 << 32, size=offsets[-1], dtype=np.uint32
    )
    docs = pa.record_batch(
        {"doc_id": np.arange(len(lengths)), "words": _paginate_words(words, offsets)}
    )
    tracemalloc.start()
    try:
        messages = _build_seed_messages(docs, 4, 50)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    seeds, doc_ids, positions = gather_messages(messages)[1]
    starts = offsets[doc_ids] + positions
    assert (
        len(np.unique(starts))
        == len(starts)
        == sum(max(length - 3, 0) for length in lengths)
    )
    assert (starts + 4 <= offsets[doc_ids + 1]).all()
    assert (seeds == hash_windows(words, 4)[starts] >> 32).all()
    assert peak_bytes < 10 * words.nbytes


def test_matches_full_shard_without_duplicating_seeds_in_memory():
    offsets = 500 * np.arange(2001)
    doc_ids = (np.arange(2000) - 1000) << 40
    words = np.random.default_rng(0).integers(
        1 << 32, size=offsets[-1], dtype=np.uint32
    )
    words[-500:] = words[:500]
    messages = _build_seed_messages(
        pa.record_batch({"doc_id": doc_ids, "words": _paginate_words(words, offsets)}),
        4,
        50,
    )
    tracemalloc.start()
    try:
        matches = _match_first_occurrences(messages, 50)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    rows = sorted(np.column_stack(gather_messages(matches)[1]).tolist())
    duplicate_matches = [row[1:] for row in rows if row[0] == doc_ids[-1]]
    assert duplicate_matches == [
        [doc_ids[0], position, position] for position in range(497)
    ]
    assert peak_bytes < 12 * words.nbytes


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call `func` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gathers_messages_in_sender_order_without_duplicating_columns_in_memory():
    counts = (
        np.random.default_rng(0).integers(1000, size=(50, 10_000))
        << np.arange(50)[:, None]
    )
    log_counts = np.log1p(counts, dtype=np.float32)
    messages = pa.concat_tables(
        build_messages(-n, [(0, serialise_arrays(counts[n], log_counts[n]))])
        for n in range(50)
    )
    (senders, columns), peak_bytes = measure_peak_memory(
        lambda: gather_messages(messages)
    )
    assert (senders == np.arange(-49, 1).repeat(10_000)).all()
    for column, values in zip(columns, (counts, log_counts), strict=True):
        np.testing.assert_array_equal(column, values[::-1].ravel(), strict=True)
    assert peak_bytes < 1.2 * (senders.nbytes + counts.nbytes + log_counts.nbytes)


def test_releases_memory_after_each_ngram_block(monkeypatch):
    block_size, mock_release = 200_000, Mock()
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: Mock(partitionId=lambda: 0))
    monkeypatch.setattr(
        "pyarrow.default_memory_pool", lambda: Mock(release_unused=mock_release)
    )
    words = (
        np.random.default_rng(0).integers(10_000, 30_000, size=(1200, 499)).astype(str)
    )
    texts = [" ".join(doc_words) for doc_words in words]
    docs = pa.record_batch(
        {"doc_id": range(1200), "text": texts, "trains": [True] * 1200}
    )
    empty = np.zeros(0, np.int64)
    model = _ModelSpec(
        3,
        0,
        block_size,
        3,
        3 * block_size,
        20_001,
        pd.Index(empty),
        empty,
        np.array([0, 1200]),
    )
    messages, peak_bytes = measure_peak_memory(
        lambda: pa.Table.from_batches(model.send_ngrams(iter([docs])))
    )
    assert (
        gather_messages(messages.filter(messages["address"].to_numpy() >= 0))[1][
            0
        ].sum()
        == 3 * block_size
    )
    assert peak_bytes < 120 * block_size
    assert mock_release.call_count == len(messages["sender"].unique()) == 3
