"""Test chaining and alignment against brute force, and duplicate passage detection and removal."""

import random
from collections import Counter
from itertools import pairwise, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from payops.llm import passage_search, seed_index
from payops.llm.arrays import lengths_to_offsets
from payops.llm.chaining import GAP_COST, Match, _find_extensions, chains, extend
from payops.llm.documents import select_ids_for_join
from payops.llm.passage_search import (
    CHAIN_TYPE,
    PAGE_WORDS,
    PASSAGE_TYPE,
    PassageSearch,
)
from payops.llm.passages import remove_passages, find_passages
from payops.llm.steps import CheckpointStore
from payops.llm.words import hash_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    with_conflicting_columns,
)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def gaps(first: Match, second: Match) -> tuple[int, int]:
    return second.x - first.x - first.length, second.y - first.y - first.length


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_score_matches_quadratic_dp_optimum(seed):
    rng, scores = random.Random(seed), {}
    matches = {
        Match(rng.randrange(400), rng.randrange(400), rng.randint(1, 12))
        for _ in range(60)
    }
    for match in sorted(matches):
        predecessors = [(score, gaps(other, match)) for other, score in scores.items()]
        gains = [
            score - GAP_COST * sum(gap) for score, gap in predecessors if min(gap) >= 0
        ]
        scores[match] = match.length + max([0, *gains])
    result = list(chains(sorted(matches)))
    assert sorted(sum(result, [])) == sorted(matches)
    assert all(min(gaps(*pair)) >= 0 for chain in result for pair in pairwise(chain))
    cost = GAP_COST * sum(sum(gaps(*pair)) for pair in pairwise(result[0]))
    assert sum(match.length for match in result[0]) - cost == pytest.approx(
        max(scores.values())
    )


@pytest.mark.parametrize("seed", range(20))
def test_extend_returns_edit_distance_and_stops_at_unrelated_text(seed):
    rng = random.Random(seed)
    source = generate_words(rng, 80)
    words = edited(rng, source, rng.sample(range(60), 5))
    x, y, edits = extend([*words, *"abcdefghijklmn"], [*source, *"opqrstuvwxyz"], 0.2)
    assert (x, y, edits) == (len(words), len(source), edit_distance(words, source))


def test_exact_match_is_not_extended_into_unrelated_text():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    words = ReadCountingList([*range(60), *range(100, 200)])
    assert extend(words, [*range(60), *range(200, 300)], 0.2) == (60, 60, 0)
    assert words.reads < 70


@pytest.mark.parametrize("edit_rate", [0, 0.05, 0.2, 0.3, 0.51, 0.9])
def test_early_termination_does_not_drop_extensions(monkeypatch, edit_rate):
    rng, pairs = random.Random(0), []
    for _ in range(500):
        prefix, suffix = generate_words(rng, rng.randrange(20)), generate_words(
            rng, rng.randrange(80)
        )
        pairs.append(
            [prefix + generate_words(rng, rng.randrange(20)) + suffix for _ in range(2)]
        )
    extensions = [_find_extensions(*pair, edit_rate) for pair in pairs]
    monkeypatch.setattr("payops.llm.chaining._is_dead_end", lambda *_: False)
    assert extensions == [_find_extensions(*pair, edit_rate) for pair in pairs]


def make_unique_words(prefix: object, count: int = 30) -> list[str]:
    return [f"{prefix}-{i}" for i in range(count)]


@pytest.fixture(scope="module")
def planted(spark):
    """Pad each test passage with unique words, deduplicate, and return the rows by case name."""
    rng = random.Random(0)
    passage, hot_passage, long_passage, split_passage = (
        generate_words(rng, size) for size in (200, 70, 40_000, 60)
    )
    inserts = {
        "first": passage,
        "whole": passage,
        "just long enough": passage[20:70],
        "too short": passage[20:69],
        "edited": edited(rng, passage, range(25, 190, 25)),
        "interrupted": passage[:45] + make_unique_words("aside", 15) + passage[45:90],
        "swapped": passage[100:] + passage[:100],
        "repeats itself": generate_words(rng, 60) * 3,
        "head": split_passage[:45],
        "tail": split_passage[15:],
        "head and tail": split_passage,
        "head and tail again": split_passage,
        "long": long_passage,
        "long again": edited(rng, long_passage, range(100, 39_900, 60)),
        "monotone": ["la"] * 400,
        "monotone again": ["la"] * 900,
        **{f"hot {i}": hot_passage for i in range(150)},
        **{f"clean {i}": generate_words(rng, 300) for i in range(30)},
    }
    texts = {
        name: " ".join(make_unique_words(f"a{doc_id}") + insert)
        + "\n"
        + " ".join(make_unique_words(f"b{doc_id}"))
        for doc_id, (name, insert) in enumerate(inserts.items())
    }
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts.values())))
    spark.conf.set("spark.payops.sliceRows", 40)
    try:
        rows = sorted(remove_passages(docs_df, find_passages(docs_df)).collect())
    finally:
        spark.conf.unset("spark.payops.sliceRows")
    return dict(zip(texts, rows, strict=True))


@pytest.mark.parametrize(
    "name",
    [
        "whole",
        "just long enough",
        "edited",
        "interrupted",
        "swapped",
        "head and tail again",
    ]
    + ["long again", "monotone again", "hot 1", "hot 149"],
)
def test_removes_duplicate_passage_and_preserves_surrounding_text(planted, name):
    doc_id = planted[name].original.doc_id
    assert planted[name].text == " ".join(
        make_unique_words(f"a{doc_id}") + make_unique_words(f"b{doc_id}")
    )
    assert planted[name].removed_words == len(planted[name].original.text.split()) - 60


def test_preserves_first_occurrences_short_duplicates_and_clean_documents(planted):
    names = [
        "first",
        "too short",
        "repeats itself",
        "head",
        "tail",
        "head and tail",
        "long",
    ]
    for name in [*names, "monotone", "hot 0", *(f"clean {i}" for i in range(30))]:
        assert planted[name][1:] == (planted[name].original.text, 0, [])


def test_deduplicated_documents_share_no_fifty_word_window(planted):
    texts = [row.text.split() for row in planted.values()]
    window_hashes = (
        {hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)}
        for words in texts
    )
    assert (
        max(
            Counter(
                window_hash
                for doc_hashes in window_hashes
                for window_hash in doc_hashes
            ).values()
        )
        == 1
    )


def test_passage_reports_source_id_and_edit_count(planted):
    (passage,) = planted["edited"].passages
    words = planted["edited"].original.text.split()[passage.start : passage.stop]
    source = planted["first"].original.text.split()[
        passage.source_start : passage.source_stop
    ]
    assert (passage.source_id, passage.edits) == (0, edit_distance(words, source))


def test_finds_short_near_duplicates_up_to_max_edit_rate(spark):
    # Synthetic edits are either evenly spaced, which breaks most seed matches, or random.
    rng, inserts = random.Random(0), []
    for size, percent, _ in product((50, 60, 80, 100), (5, 10, 15, 20), range(5)):
        source, num_edits = generate_words(rng, size), size * percent // 100
        edit_positions = {(i + 1) * size // (num_edits + 1) for i in range(num_edits)}
        inserts += [
            source,
            [
                f"new{i}" if i in edit_positions else word
                for i, word in enumerate(source)
            ],
        ]
        source = generate_words(rng, size)
        near_duplicate = edited(
            rng, source, rng.sample(range(4, size - 4), num_edits - 1)
        )
        inserts += [source, near_duplicate] * (len(near_duplicate) >= 50)
    texts = [
        make_unique_words(f"a{i}") + insert + make_unique_words(f"b{i}")
        for i, insert in enumerate(inserts)
    ]
    passages = find_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert len({row.doc_id for row in passages}) == len(texts) // 2
    for doc_id, start, stop, source_id, source_start, source_stop, edits in passages:
        words, source = (
            texts[doc_id][start:stop],
            texts[source_id][source_start:source_stop],
        )
        assert doc_id % 2 and source_id == doc_id - 1
        assert 30 <= start <= stop - 50 and stop <= len(texts[doc_id]) - 30
        assert edit_distance(words, source) <= edits <= (len(words) + len(source)) / 10


@pytest.mark.parametrize("layers", [0, 3])
def test_finds_near_duplicate_when_its_fragments_occur_earlier(spark, layers):
    # Synthetic data: each layer places both fragments next to another shared line.
    passage = make_unique_words("whole", 60)
    prefix, suffix = passage[:45], passage[15:]
    lines = [make_unique_words(f"line{i}") for i in range(2 * layers)]
    inserts = [prefix, suffix, *lines]
    inserts += [line + prefix for line in lines[:layers]] + [
        suffix + line for line in lines[layers:]
    ]
    inserts += [passage, [*passage[:30], "changed", *passage[31:]]]
    texts = [
        make_unique_words(f"a{i}") + insert + make_unique_words(f"b{i}")
        for i, insert in enumerate(inserts)
    ]
    passages = find_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert passages == [(len(texts) - 1, 30, 90, len(texts) - 2, 30, 90, 1)]


@pytest.fixture
def searched(spark, monkeypatch):
    """Provide a search function that returns duplicate passages and the candidate pair count."""
    original_store = CheckpointStore.store
    pair_counts = []

    def store_and_count_pairs(checkpoints, df):
        stored_df = original_store(checkpoints, df)
        columns = set(df.columns)
        if {"doc_id", "source_id"} <= columns and not columns & {
            "position",
            "pages",
            "edits",
        }:
            pair_counts.append(stored_df.count())
        return stored_df

    def search(inserts):
        texts = [
            make_unique_words(f"a{i}") + insert + make_unique_words(f"b{i}")
            for i, insert in enumerate(inserts)
        ]
        passages_df = find_passages(documents(spark, enumerate(map(" ".join, texts))))
        return sorted(passages_df.collect()), sum(pair_counts)

    monkeypatch.setattr(CheckpointStore, "store", store_and_count_pairs)
    return search


def test_texts_sharing_only_one_line_are_not_candidate_pairs(searched):
    # Synthetic data: each line appears in 23 texts, and no two texts share more than one line.
    inserts = [
        [
            word
            for line_index in range(4)
            for word in make_unique_words(
                f"{line_index}:{(a + line_index * b) % 23}", 15
            )
        ]
        for a, b in product(range(23), repeat=2)
    ]
    near_duplicate = [*inserts[300][:22], "changed", *inserts[300][23:]]
    passages, pair_count = searched([*inserts, near_duplicate])
    assert passages == [(len(inserts), 30, 90, 300, 30, 90, 1)]
    assert pair_count < len(inserts)


def make_decoy_inserts(fragments: list[list[str]]) -> list[list[str]]:
    """Build earlier occurrences of each fragment, both alone and next to another shared line."""
    lines = [make_unique_words(f"line{i}") for i in range(len(fragments))]
    return [
        *fragments,
        *lines,
        *(line + fragment for line, fragment in zip(lines, fragments, strict=True)),
    ]


def test_near_duplicates_with_earlier_fragments_match_only_their_original(searched):
    passage = make_unique_words("whole", 60)
    decoys = make_decoy_inserts([passage[:45], passage[15:]])
    near_duplicates = [
        [*passage[:30], f"changed{i}", *passage[31:]] for i in range(200)
    ]
    passages, pair_count = searched([*decoys, passage, *near_duplicates])
    assert passages == [
        (len(decoys) + 1 + n, 30, 90, len(decoys), 30, 90, 1) for n in range(200)
    ]
    assert pair_count < 5 * len(near_duplicates)


def test_large_candidate_group_is_fully_compared_when_first_document_does_not_match(
    searched,
):
    # Synthetic data: all texts share the same lines, but the earlier texts have too wide a gap.
    lines = [make_unique_words(f"common{i}", 17) for i in range(3)]
    wide_gap_inserts = [
        lines[0]
        + make_unique_words(f"x{n}", 20)
        + lines[1]
        + make_unique_words(f"y{n}", 20)
        + lines[2]
        for n in range(80)
    ]
    narrow_gap_inserts = [
        [*lines[0], f"x{n}", *lines[1], f"y{n}", *lines[2]] for n in range(2)
    ]
    assert searched([*wide_gap_inserts, *narrow_gap_inserts])[0] == [
        (81, 30, 83, 80, 30, 83, 2)
    ]


def test_chains_with_same_source_position_share_one_excerpt():
    matches = np.array([(0, position, 0) for position in range(500)])
    ((source_id, *_, excerpt_chains),) = PassageSearch().chain(matches, 50)
    assert (source_id, len(excerpt_chains)) == (0, 500)


def test_shard_is_chained_in_one_batch_without_crossing_document_boundaries(
    monkeypatch,
):
    # Each document's matches start where the previous document's matches end.
    chain_spy = Mock(wraps=PassageSearch().chain)
    positions = np.arange(5000)
    monkeypatch.setattr(PassageSearch, "chain", chain_spy)
    sources = np.zeros(5000, int)
    packed_matches = seed_index._send(
        sources, positions // 10, sources, positions, positions
    )
    rows = seed_index._build_document_chains(
        packed_matches, PassageSearch()
    ).to_pylist()
    assert chain_spy.call_count == 1
    assert [row["doc_id"] for row in rows] == [*range(500)] and rows[0]["chains"] == []
    for row in rows[1:]:
        (excerpt,), start = row["chains"], 10 * row["doc_id"]
        match = [start, start - PAGE_WORDS * excerpt["first_page"], 13]
        assert row["shared"] == np.int32([start, start + 10]).tobytes()
        assert excerpt["chains"] == [np.int32(match).tobytes()]


@pytest.mark.parametrize("group_size", [1, 150, 10_000])
@pytest.mark.parametrize(
    ("method", "width"), [("_open_seeds", 4), ("_open_windows", 50)]
)
def test_seed_selection_is_independent_of_adjacent_texts(
    monkeypatch, group_size, method, width
):
    # All seeds are shared, but the first texts would only reach passage length if concatenated.
    lengths = [30, 0, 30, 3, 60, 60, 130, 0]
    passage_stops = {5: 60, 6: 70}
    offsets = lengths_to_offsets(np.array(lengths))
    words = np.concatenate([np.arange(length, dtype=np.uint32) for length in lengths])
    shared_ranges = pa.array(
        [np.int32([0, length - 3] * (length > 3)).tobytes() for length in lengths]
    )
    passages = [
        [(0, passage_stops[n], 0, 0, 0, 0)] if n in passage_stops else None
        for n in range(len(lengths))
    ]
    monkeypatch.setattr(passage_search, "_GROUP_SIZE", group_size)
    selected_seeds = passage_search._select_seeds(
        getattr(PassageSearch(), method),
        passage_search._paginate_words(words, offsets),
        shared_ranges,
        pa.array(passages, pa.list_(PASSAGE_TYPE)),
    )
    hashes = (
        hash_windows(np.arange(130, dtype=np.uint32), width).view(np.int64).tolist()
    )
    seeds = [
        {"seed": seed_hash, "position": n, "is_first": True}
        for n, seed_hash in enumerate(hashes)
    ]
    assert selected_seeds.to_pylist() == [
        [],
        [],
        [],
        [],
        seeds[: 61 - width],
        [],
        seeds[71 - width :],
        [],
    ]


def align_passages(
    search: PassageSearch, words: list[int], source: list[int]
) -> list[tuple]:
    """Return the aligned passages between two texts given as integer word IDs."""
    seed_size = search.seed_words
    first_positions = {
        tuple(source[y : y + seed_size]): y
        for y in range(len(source) - seed_size, -1, -1)
    }
    seeds = (tuple(words[x : x + seed_size]) for x in range(len(words)))
    matches = np.array(
        [
            (0, x, first_positions[seed])
            for x, seed in enumerate(seeds)
            if seed in first_positions
        ]
    )
    excerpts = [
        dict(zip(CHAIN_TYPE.names, row, strict=True))
        for row in search.chain(matches, seed_size)
    ]
    for excerpt in excerpts:
        excerpt_words = source[excerpt["first_page"] * PAGE_WORDS :][
            : excerpt["pages"] * PAGE_WORDS
        ]
        excerpt["words"] = [np.array(excerpt_words, np.uint32).tobytes()]
    return search._align(np.array(words, np.uint32), excerpts)


def test_texts_sharing_only_one_line_are_not_aligned(monkeypatch):
    calls = []
    source = [*range(300)]
    prefix = range(1000, 1100)
    suffix = range(2000, 2100)
    monkeypatch.setattr(
        "payops.llm.passage_search.align", lambda *args: calls.append(args) or []
    )
    align_passages(PassageSearch(), [*prefix, *source[100:139], *suffix], source)
    assert not calls
    align_passages(PassageSearch(), [*prefix, *source[100:140], *suffix], source)
    assert len(calls) == 1


@pytest.mark.parametrize("settings", [(50, 0.2), (50, 0.0), (10, 0.5), (1, 0.2)])
def test_word_count_prefilter_does_not_drop_passages(monkeypatch, settings):
    rng = random.Random(0)
    search = PassageSearch(*settings)
    pairs = []
    for _ in range(300):
        source = rng.choices(range(500), k=rng.randrange(35, 110))
        edit_rate = rng.uniform(-0.05, 0.3)
        words = rng.choices(range(500, 1000), k=rng.choice([0, 5, 200]))
        for word in source:
            new_word = rng.randrange(500, 1000)
            words += (
                rng.choice([[], [new_word], [word, new_word]])
                if rng.random() < edit_rate
                else [word]
            )
        pairs.append(
            (words + rng.choices(range(500, 1000), k=rng.choice([0, 5, 200])), source)
        )
    passages = [align_passages(search, *pair) for pair in pairs]
    monkeypatch.setattr(PassageSearch, "_may_repeat", lambda *_: True)
    assert any(passages) and passages == [
        align_passages(search, *pair) for pair in pairs
    ]


def test_uses_broadcast_join_when_distinct_source_ids_are_within_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("payops.llm.documents.MAX_BROADCAST_IDS", 10)
    docs_df = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for num_sources in (10, 11):
            ids_df = select_ids_for_join(
                spark.range(1000).selectExpr(f"id % {num_sources} AS doc_id")
            )
            joined_df = docs_df.join(ids_df, "doc_id", "left_semi")
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == (num_sources == 10)
            assert sorted(row.doc_id for row in joined_df.collect()) == [
                *range(num_sources)
            ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_handles_edge_case_rows_and_empty_tables(spark):
    text = " ".join(make_unique_words("É", 50))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-1, text),
        (-1, text),
        (99, f" {text}\n"),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_passages(docs_df, find_passages(docs_df)).select(
        "original.doc_id", "text"
    )
    assert sorted(deduplicated_df.collect()) == [
        (-1, text),
        *enumerate(EDGE_CASE_TEXTS),
        (99, " "),
    ]
    empty_df = documents(spark, [])
    assert remove_passages(empty_df, find_passages(empty_df)).isEmpty()
