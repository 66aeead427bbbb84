"""Test word splitting, hashing and array utilities against simple reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from payops.llm.arrays import (
    iter_bounded_slices,
    factorize_rows,
    split_lists,
    lengths_to_offsets,
)
from payops.llm.linking import find_component_roots
from payops.llm.parcels import serialise_arrays, deserialise_arrays
from payops.llm.words import split_words

examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)


@examples
@given(st.lists(st.none() | st.text("aAbé\x00 \n\x0b ", max_size=40), min_size=2))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    expected = [(text or "").encode().lower().split() for text in texts[1:]]
    assert [len(starts) for starts in split_lists(words.starts, words.offsets)] == list(
        map(len, expected)
    )
    pairs = set(zip(sum(expected, []), words.hashes(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(split_words(pa.array([" ".join(words)])).hashes())) == 100


@examples
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_slices_cover_all_lists_and_only_single_list_slices_exceed_max_size(
    lengths, max_size
):
    batches = [
        lengths[row_slice]
        for row_slice in iter_bounded_slices(
            lengths_to_offsets(np.array(lengths, int)), max_size
        )
    ]
    assert sum(batches, []) == lengths
    assert all(sum(batch) <= max_size or len(batch) == 1 for batch in batches)


def test_factorize_rows_handles_composite_key_overflow():
    columns = np.random.default_rng(0).choice([0, 5, 2**30], (4, 500))
    unique_indices, codes = factorize_rows(*columns)
    assert np.array_equal(columns[:, unique_indices], np.unique(columns, axis=1))
    assert np.array_equal(columns[:, unique_indices][:, codes], columns)


@examples
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))))
def test_array_serialisation_round_trips(lists):
    arrays = [
        *(np.array(values, np.int64) for values in lists),
        np.float32([-1.5]),
        np.array([True]),
    ]
    assert [
        array.tolist() for array in deserialise_arrays(serialise_arrays(*arrays))
    ] == [array.tolist() for array in arrays]


@examples
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_connected_component_root_is_min_node_id(edges):
    expected = list(range(20))
    for edge in edges:
        low, high = sorted(expected[node] for node in edge)
        expected = [low if root == high else root for root in expected]
    assert find_component_roots(20, *np.array(edges).T).tolist() == expected
